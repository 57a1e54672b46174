"""Approximate search for the vectors with the largest inner products, by vantage-point trees.

The vectors are dealt over shards by their ids, and each shard builds a tree: a node holds a
vantage point and the median distance to it, which divides the rest into near and far. With
one more component that gives all vectors the same length, the largest product is the smallest distance, so
the triangle inequality tells which half can't hold a better match. A relaxed search leaves a
half earlier, as if the gap to it were wider by a factor; factor one is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.vectors import ASKED, BLOCK, RESULT, Best, highest, matrix, usable_vectors
from eventlens.sources.staging import stage_table

LEAF = 512  # vectors in a leaf at most
FACTOR = 2.0  # recall is above 0.99 on the vectors it was measured on, clustered ones included


class Tree:
    """A vantage-point tree over the rows of a matrix."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, leaf: int = LEAF):
        self.rows, self.vantage = rows, None
        if len(rows) > leaf:
            vantage = points[rows[len(rows) // 2]]
            distance = np.sqrt(((points[rows] - vantage)**2).sum(1))
            median = np.median(distance)
            near = distance <= median
            if not near.all():  # equal distances can't be divided: such a node stays a leaf
                self.vantage, self.median, self.rows = vantage, median, None
                self.near, self.far = Tree(points, rows[near], leaf), Tree(points, rows[~near], leaf)


class Shard:
    """The vectors of one shard with their tree, which answers any number of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int):
        self.ids, self.vectors, self.leaf = ids, vectors, leaf
        squares = (vectors**2).sum(1)
        self.longest = squares.max()
        self.tree = Tree(np.column_stack((vectors, np.sqrt(self.longest - squares))), np.arange(len(ids)), leaf)

    def best(self, queries: np.ndarray, asked: np.ndarray, k: int, factor: float) -> Best:
        """The k best matches here of each query; ids of queries and their vectors are given."""
        best, lengths = Best(queries, k), (asked**2).sum(1)
        grain = np.sqrt(self.longest * lengths)[:, None] * 2.0**-40  # so that equal vectors have equal scores in any product

        def visit(node: Tree, active: np.ndarray) -> None:
            if not len(active):
                return
            if node.vantage is None:
                for i in range(0, len(node.rows), self.leaf):
                    rows = node.rows[i:i + self.leaf]
                    best.add(active, np.round(asked[active] @ self.vectors[rows].T / grain[active]), self.ids[rows])
                return
            gap = np.sqrt(np.maximum(0, lengths[active] + self.longest - 2 * asked[active] @ node.vantage[:-1])) - node.median
            near = gap <= 0
            visit(node.near, active[near])
            visit(node.far, active[~near])
            # Distance of the k-th best match so far.
            reach = np.sqrt(np.maximum(0, lengths[active] + self.longest - 2 * best.scores[active, -1] * grain[active, 0]))
            open_ = np.abs(gap) * factor <= reach * (1 + 1e-9)
            visit(node.far, active[near & open_])
            visit(node.near, active[~near & open_])

        visit(self.tree, np.arange(len(queries)))
        place = np.minimum(np.searchsorted(self.ids, best.ids), len(self.ids) - 1)
        exact = np.stack([(self.vectors[p] * q).sum(1) for p, q in zip(place, asked)])
        best.scores = np.where(best.scores > -np.inf, exact, -np.inf)
        return best


def _search(k: int, factor: float, leaf: int):
    """Reads shard after shard, first its vectors, then the queries; memory holds one shard and one batch of queries."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, tree = None, [], None
        for batch in batches:
            shards, asks = batch.column("shard").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.diff(shards * 2 + asks, prepend=-1, append=-1))
            for begin, end in zip(edges, edges[1:]):
                if shards[begin] != shard:
                    shard, held, tree = shards[begin], [], None
                rows = batch.slice(begin, end - begin)
                part = rows.column("id").to_numpy(), matrix(rows.column("vector"))
                if not asks[begin]:
                    held.append(part)
                elif held:
                    tree = tree or Shard(*map(np.concatenate, zip(*held)), leaf)
                    for i in range(0, len(rows), ASKED):
                        yield from tree.best(part[0][i:i + ASKED], part[1][i:i + ASKED], k, factor).table().to_batches()
    return search


def near_products(data: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", factor: float = FACTOR, shard: int = BLOCK, leaf: int = LEAF) -> DataFrame:
    """About the k rows of data with the largest inner products with each query.

    Both tables have unique whole-number ids and vectors of one length. Every row of data is in a
    tree, each tree is built once, and every query searches all trees. factor 1 finds the exact answer; a larger one leaves
    branches earlier. shard: vectors in a tree, about. A query's own id is left out.

    Returns query_id, rank (from 1), vec_id and score, the product in double precision; ties go to
    the smaller id, and there are fewer rows where data has fewer. Rows without an id, or
    whose vector is null, empty, zero or holds a null or non-finite component, take no part. Of rows that share an id,
    the one with the smallest vector counts. Empty tables give an empty result.
    """
    one = lambda rows: usable_vectors(rows, id_col, vector_col).filter(F.exists("vector", lambda x: x != 0)).groupBy("id").agg(F.min("vector").alias("vector"))
    data, queries = stage_table(one(data), "vectors"), stage_table(one(queries), "queries")
    shards = -(-data.count() // shard) or 1
    # Vectors go to one task for their shard and stay there; every query is sent to all shards.
    placed = data.select(F.pmod(F.xxhash64("id"), F.lit(shards).cast("long")).alias("shard"), F.lit(False).alias("asks"), "id", "vector")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard")
    rows = placed.unionByName(queries.select(every, F.lit(True).alias("asks"), "id", "vector"))
    rows = rows.repartition(shards, "shard").sortWithinPartitions("shard", "asks", "id")
    return highest(rows.mapInArrow(_search(k, factor, leaf), RESULT), k)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the 20 best matches of every twentieth vector of `embeddings`, by inner product."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return near_products(rows, rows.filter("vec_id % 20 = 0"))
