"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.sources.staging import stage_table


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    links: columns `a` and `b`, in any order, repeats allowed. Returns `node` and
    `component`, one row for each node of a link. Every turn hooks all neighbours
    of a node to the smallest of them, first upwards and then downwards, until only
    stars are left; the number of turns grows with the logarithm of the longest
    chain. Each turn aggregates before it joins, so a node with many neighbours is
    never gathered in one place, and is written out, so a lost executor costs one
    turn. No links give no rows.
    """
    edges = stage_table(links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    while True:
        # Larger neighbours of each node go to the smallest node around it.
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Then a node and its smaller neighbours go to the smallest of these.
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = edges.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")).select("e.*").filter("u <> v").distinct()
        edges = stage_table(edges, "links")
        # Done when every node has one smaller neighbour, which itself has none.
        ends = edges.select(F.col("u").alias("x"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(edges.select(F.col("v").alias("x"), F.lit(0).alias("up"), F.lit(1).alias("down")))
        if ends.groupBy("x").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up > 1 or up = 1 and down = 1").isEmpty():
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
