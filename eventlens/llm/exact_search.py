"""Exact search for the vectors with the largest inner products, as a Voronoi join.

Every vector belongs to the nearest of a few pivots. A group is summed up by its size and
its radius. A query first searches the group that promises most. Its k-th best score there is
a bound: another group can matter only if the pivot's product plus the query's length times the
radius reaches it. Only such groups are searched as well, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.vectors import ASKED, BLOCK, Best, highest, matrix, search_blocks, usable_vectors
from eventlens.sources.staging import stage_table

PIVOTS = 64
COLUMNS = 1024  # vectors multiplied at once


def _nearest_pivot(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = matrix(batch.column("vector"))
                group = np.argmin((pivots**2).sum(1) - 2 * x @ pivots.T, axis=1)
                distance = np.sqrt(((x - pivots[group])**2).sum(1))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(group, pa.int32()), pa.array(distance)], ["id", "vector", "group", "distance"])
    return run


def _groups_to_ask(pivots: np.ndarray, radius: np.ndarray, first: bool):
    """The most promising group of each query, or all others that may hold something above its bound."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            q = matrix(batch.column("vector"))
            length = np.sqrt((q**2).sum(1))[:, None]
            product = np.where(radius < 0, -np.inf, q @ pivots.T)  # an empty group has no radius
            best = np.argmax(product, axis=1)
            if first:
                row, group = np.arange(len(q)), best
            else:
                slack = 1e-9 * length * (np.sqrt((pivots**2).sum(1)) + radius)
                ask = product + length * radius + slack >= batch.column("bound").to_numpy()[:, None]
                ask[np.arange(len(q)), best] = False
                row, group = np.nonzero(ask & (radius >= 0))
            row = pa.array(row)
            yield pa.RecordBatch.from_arrays([batch.column("id").take(row), batch.column("vector").take(row), pa.array(group.astype(np.int32))], ["id", "vector", "group"])
    return run


def _multiply(k: int):
    def search(ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, asked: np.ndarray) -> Best:
        best, every = Best(queries, k), np.arange(len(queries))
        for i in range(0, len(ids), COLUMNS):
            best.add(every, asked @ vectors[i:i + COLUMNS].T, ids[i:i + COLUMNS])
        return best
    return search


def top_products(data: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", pivots: int = PIVOTS) -> DataFrame:
    """The k rows of data with the largest inner products with each query, found exactly.

    Both tables have whole-number ids and vectors of one length. A query's own id is left out
    of its answers. Scores are sums in double precision, exact for whole numbers below 2**53.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller id, and there are
    fewer rows where data has fewer. Rows without an id, or whose vector is null, empty or
    holds a null or non-finite component, take no part. Each repeated row of data is an
    answer of its own; of queries that share an id, the one with the smallest vector asks. Empty tables give an empty result.
    """
    data, queries = usable_vectors(data, id_col, vector_col), usable_vectors(queries, id_col, vector_col)
    queries = stage_table(queries.groupBy("id").agg(F.min("vector").alias("vector")), "queries")
    chosen = data.orderBy(F.xxhash64("id"), "id").limit(pivots).collect()  # as many rows as pivots
    if not chosen:
        return highest(queries.select(F.col("id").alias("query_id"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score")).limit(0), k)
    points = np.array([r["vector"] for r in chosen])
    grouped = stage_table(data.mapInArrow(_nearest_pivot(points), "id long, vector array<double>, group int, distance double"), "vector_groups")
    radius, blocks = np.full(len(points), -1.0), [1] * len(points)
    for r in grouped.groupBy("group").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).collect():  # one row for each pivot
        radius[r["group"]], blocks[r["group"]] = r["radius"], -(-r["n"] // BLOCK)
    slices = F.get(F.array(*(F.lit(b).cast("long") for b in blocks)), F.col("group"))
    parts = -(-queries.count() // ASKED) or 1

    def ask(rows: DataFrame, first: bool) -> DataFrame:
        wanted = rows.mapInArrow(_groups_to_ask(points, radius, first), "id long, vector array<double>, group int")
        return search_blocks(grouped.drop("distance"), wanted, slices, parts, _multiply(k))

    near = stage_table(highest(ask(queries, True), k), "nearest_group")
    bounds = near.filter(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("bound"))
    bounded = queries.join(bounds, "id", "left").select("id", "vector", F.coalesce("bound", F.lit(float("-inf"))).alias("bound"))
    return highest(near.drop("rank").unionByName(ask(bounded, False)), k)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 best matches of every hundredth vector of `embeddings`, by integer products of components in 1024ths."""
    rows = usable_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding")
    rows = rows.select("id", F.transform("vector", lambda x: F.floor(x * 1024).cast("double")).alias("vector"))
    found = top_products(rows, rows.filter("id % 100 = 0"), 10, "id", "vector")
    return found.withColumn("score", F.col("score").cast("long"))
