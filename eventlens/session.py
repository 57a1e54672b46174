"""Session settings the operators rely on, and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

SETTINGS = {
    # Time columns are UTC instants; dates and truncations are taken in UTC.
    "spark.sql.session.timeZone": "UTC",
    # A repeated JSON key keeps its last value instead of failing the parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # The JVM only interprets methods above this size, and reading an envelope makes larger ones.
    # Beyond it Spark generates a smaller method for each step instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to a running session."""
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the cluster's `spark.checkpoint.dir`. Only when it is unset (a local
    session, as in tests) a folder under the warehouse directory is chosen and
    registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        wh = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = os.path.join(wh.replace("file:", ""), "_eventlens_checkpoints")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path under the shared folder, unique to this call."""
    return os.path.join(checkpoint_root(spark), "work", *parts, uuid.uuid4().hex)
