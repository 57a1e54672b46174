"""Load the input tables of a data folder."""

from __future__ import annotations

import os
from typing import Optional, Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition df on `keys` when its scan gives fewer partitions than there are cores.

    A Parquet row group is read by one task, so a table written as a few large
    row groups would run every later row-level stage on a few cores. On a
    cluster reading many files the scan already yields far more partitions
    than cores and df is returned unchanged. The keys are unique per row, so
    the hash spreads rows evenly and a retried task sees the same rows. How many
    partitions a stream's batches will have is not known, so a stream is always spread.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if not df.isStreaming and df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys)


# Unique row keys of the tables that grow with the traffic.
ROW_KEYS = {
    "event_lines": ("source", "line"),
    "warehouse_events": ("wh_id",),
    "dead_letters": ("dl_id",),
    "gateway_receipts": ("receipt_id",),
}


def load(spark: SparkSession, base: str, name: str, keys: Optional[Sequence[str]] = None) -> DataFrame:
    """Read table `name` stored as `<base>/<name>.parquet`, spread over the cores if it grows with traffic."""
    df = spark.read.parquet(table_path(base, name))
    keys = keys or ROW_KEYS.get(name)
    return spread(df, keys) if keys else df
