"""Intermediate tables in the shared checkpoint folder.

A job that branches several outputs from one expensive result writes that
result once as Parquet under the cluster's checkpoint folder and reads it back.
This cuts the lineage (a lost executor does not force a re-parse of the raw
lines) and lets each branch read only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventlens.session import work_path


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write df as Parquet to a fresh folder under the checkpoint root and return it read back."""
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
