"""Parts that the vector searches share: usable vectors, running best lists, and blocks of work."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 16_384  # vectors searched at once, about
ASKED = 4_096  # queries answered at once, about
RESULT = "query_id long, vec_id long, score double"


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of all rows with an id and a vector whose components are all finite."""
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.select(F.col(id_col).cast("long").alias("id"), v.alias("vector")).filter("id is not null and size(vector) > 0").filter(F.coalesce(finite, F.lit(False)))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Best:
    """The k highest scores of each query so far; of equal scores, those of the smallest ids."""

    def __init__(self, queries: np.ndarray, k: int):
        self.queries, self.k = queries, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer each query in `rows` the scores of all `ids`, which ascend. A query is not offered its own id."""
        scores = np.where(self.queries[rows, None] == ids, -np.inf, scores)
        top = np.argsort(-scores, axis=1, kind="stable")[:, :self.k]
        scores = np.concatenate((self.scores[rows], np.take_along_axis(scores, top, 1)), 1)
        ids = np.concatenate((self.ids[rows], ids[top]), 1)
        order = np.lexsort((ids, -scores), axis=1)[:, :self.k]
        self.scores[rows], self.ids[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)

    def table(self) -> pa.Table:
        found = self.scores > -np.inf
        return pa.table({"query_id": np.repeat(self.queries, found.sum(1)), "vec_id": self.ids[found], "score": self.scores[found]})


def search_blocks(data: DataFrame, queries: DataFrame, slices: Column, parts: int, search: Callable) -> DataFrame:
    """Best lists from every block of data for the queries that ask for its group.

    data: id, vector, group. queries: id, vector, group, one row for each group asked for.
    slices: into how many blocks a group is dealt, so a large group is searched by many
    tasks; parts: the same for queries. search gets (ids, vectors, queries, their vectors), ids ascending,
    and returns a Best. Data of a group is sent only to the parts that ask for it.
    """
    queries = queries.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)))
    data = data.withColumn("slice", F.pmod(F.xxhash64("id"), slices))
    key = ["part", "slice", "group"]
    asked = queries.select(F.col("group").alias("asked"), F.col("part").alias("by")).distinct()
    data = data.join(asked, F.col("group") == F.col("asked")).withColumnRenamed("by", "part").drop("asked")
    queries = queries.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return Best(np.zeros(0, np.int64), 1).table()
        left = left.sort_by("id")
        return search(left["id"].to_numpy(), matrix(left["vector"]), right["id"].to_numpy(), matrix(right["vector"])).table()

    return data.groupBy(*key).cogroup(queries.groupBy(*key)).applyInArrow(run, RESULT)


def highest(found: DataFrame, k: int) -> DataFrame:
    """The k best of each query with their ranks from 1; ties go to the smaller id."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)
