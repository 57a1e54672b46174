"""Tables that a job replaces as a whole.

Each run writes its tables to a new folder and lists them, in one small file, only once all are
complete. Readers take the newest listed version. A run that stops halfway therefore changes
nothing, and a query that is reading the old version can finish. Versions that are no longer
needed are left to the storage's own expiry rules.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LISTED = "version long, run string, name string, folder string, schema string, written_at timestamp"


def _versions(spark: SparkSession, root: str) -> DataFrame:
    """The list of versions, empty before the first run."""
    try:
        return spark.read.schema(LISTED).parquet(f"{root}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LISTED)


def publish(spark: SparkSession, root: str, tables: Mapping[str, DataFrame], partition_by: Mapping[str, Sequence[str]] | None = None, run: str | None = None) -> int:
    """Write `tables` under `root` as its next version and switch readers to them, all at once.

    partition_by names the partition columns of some tables. `run` names the run that writes, for
    was_published to find. Returns the number of the version.
    """
    root = root.rstrip("/")
    version = (_versions(spark, root).agg(F.max("version")).first()[0] or 0) + 1
    folder = f"data/{version:06d}-{uuid.uuid4().hex}"
    for name, table in tables.items():
        table.write.partitionBy(*(partition_by or {}).get(name, ())).parquet(f"{root}/{folder}/{name}")
    rows = [(version, run, name, f"{folder}/{name}", table.schema.json()) for name, table in tables.items()]
    listed = spark.createDataFrame(rows, "version long, run string, name string, folder string, schema string").withColumn("written_at", F.current_timestamp())
    listed.coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return version


def read_published(spark: SparkSession, root: str, name: str, otherwise: DataFrame | None = None) -> DataFrame:
    """The newest complete version of the table `name` under `root`; `otherwise` if there is none yet."""
    root = root.rstrip("/")
    newest = _versions(spark, root).filter(F.col("name") == name).orderBy(F.desc("version"), F.desc("written_at"), "folder").first()
    if newest is None and otherwise is not None:
        return otherwise
    if newest is None:
        raise ValueError(f"no version of {name} has been published under {root}")
    table = spark.read.schema(StructType.fromJson(json.loads(newest.schema))).parquet(f"{root}/{newest.folder}")
    return table.select(*(f.name for f in StructType.fromJson(json.loads(newest.schema))))


def was_published(spark: SparkSession, root: str, run: str) -> bool:
    """Whether the run of this name has written its version under `root`."""
    return not _versions(spark, root.rstrip("/")).filter(F.col("run") == run).isEmpty()


def read_every_version(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """All versions of a table whose runs add to it, together; without any, an empty table of this schema."""
    root = root.rstrip("/")
    folders = [f"{root}/{r.folder}" for r in _versions(spark, root).filter(F.col("name") == name).select("folder").collect()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
