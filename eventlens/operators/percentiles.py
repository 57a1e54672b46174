"""Exact percentiles of large groups without holding a group's values in one task.

Values are first counted by range, which tells the range that holds each wanted rank. Only the
values of those ranges are then put in order. Ranges are a four-thousandth of their values wide,
so a hot tenant's values spread over many of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranks as SQL over n, the number of a group's values.
LOW_MIDDLE, HIGH_MIDDLE, NEAREST_95 = "(n + 1) div 2", "n div 2 + 1", "(95 * n + 99) div 100"


def value_range(value: Column) -> Column:
    """The range of a whole number; larger numbers never have a smaller range."""
    return (F.signum(value) * F.floor(F.ln(F.abs(value) + 1) * 4096)).cast("long")


def count_values(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """How often each value stands in each group: keys, value, n. Nulls are left out.

    All passes over the counts share one shuffle, as Spark reuses equal exchanges of a plan.
    """
    return rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("value")).agg(F.count("*").alias("n"))


def values_at(counts: DataFrame, keys: Sequence[str], ranks: Mapping[str, str]) -> DataFrame:
    """One row for each group of `counts` (see count_values) with its value at each of the ranks, which count from 1."""
    total, upto = Window.partitionBy(*keys), Window.partitionBy(*keys).orderBy("range")
    counts = counts.withColumn("range", value_range(F.col("value")))
    ranges = counts.groupBy(*keys, "range").agg(F.sum("n").alias("here"))
    ranges = ranges.select(*keys, "range", "here", (F.sum("here").over(upto) - F.col("here")).alias("before"), F.sum("here").over(total).alias("n"))
    here = lambda rank: F.when(F.expr(rank).between(F.col("before") + 1, F.col("before") + F.col("here")), F.expr(rank))
    wanted = ranges.select(*keys, "range", "before", *(here(rank).alias(f"rank_{name}") for name, rank in ranks.items()))
    wanted = wanted.where(F.coalesce(*(f"rank_{name}" for name in ranks)).isNotNull())

    within = Window.partitionBy(*keys, "range").orderBy("value")
    ordered = counts.join(wanted, [*keys, "range"]).withColumn("last", F.col("before") + F.sum("n").over(within))
    at = lambda name: F.col(f"rank_{name}").between(F.col("last") - F.col("n") + 1, F.col("last"))
    return ordered.groupBy(*keys).agg(*(F.max(F.when(at(name), F.col("value"))).alias(name) for name in ranks))
