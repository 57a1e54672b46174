"""Clean and route only the lines that landed since the last run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.operators.clean import CLEAN_COLUMNS, clean_rows
from eventlens.operators.parse import parse_lines
from eventlens.sources.staging import stage_table
from eventlens.sources.versions import publish, read_every_version, was_published
from eventlens.streaming.source import line_stream

KEYS = "tenant_id string, event_id string"
ROUTES = ", ".join(f"{c} {dict(line='bigint', ts='timestamp', received_at='timestamp').get(c, 'string')}" for c in CLEAN_COLUMNS)


def remember_accepted(cleaned: DataFrame, root: str) -> None:
    """Store the keys of events that earlier cleaning accepted, so that their copies are known."""
    keys = cleaned.where(F.col("route") == "accepted").select("tenant_id", "event_id")
    publish(cleaned.sparkSession, root, {"accepted_keys": keys}, run="earlier")


def clean_batch(lines: DataFrame, run: str, receipts: DataFrame, offsets: DataFrame, root: str) -> None:
    """Clean new lines and add them to `routes`, `dead_letters` and `accepted_keys` under `root`, all at once.

    Copies are recognised within the batch and against the stored keys of all earlier runs; no old
    line is read. A run of the same name that has finished before adds nothing.
    """
    spark = lines.sparkSession
    if was_published(spark, root, run):
        return
    cleaned = clean_rows(parse_lines(lines), receipts, offsets)
    known = read_every_version(spark, root, "accepted_keys", KEYS).distinct().withColumn("known", F.lit(True))
    cleaned = cleaned.join(known, ["tenant_id", "event_id"], "left")
    copy = (F.col("route") == "accepted") & F.col("known").isNotNull()
    cleaned = cleaned.withColumn("reason", F.when(copy, "later copy of an event").otherwise(F.col("reason"))).withColumn("route", F.when(copy, "quarantine").otherwise(F.col("route")))
    cleaned = stage_table(cleaned, "cleaned_batch")
    raw = F.when(F.col("route") == "quarantine", F.col("raw")).alias("raw")
    letters = cleaned.where(F.col("route").isin("rejected", "quarantine")).select("source", "line", "raw", F.col("reason").alias("error"), "route")
    keys = cleaned.where(F.col("route") == "accepted").select("tenant_id", "event_id")
    publish(spark, root, {"routes": cleaned.select(*CLEAN_COLUMNS, "reason", raw), "dead_letters": letters, "accepted_keys": keys}, run=run)


def start_cleaning(spark: SparkSession, archive: str, receipts: DataFrame, offsets: DataFrame, root: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Clean what is appended to the archive, all new files in one batch."""
    clean = lambda batch, batch_id: clean_batch(batch, f"batch {batch_id}", receipts, offsets, root)
    writer = line_stream(spark, archive).writeStream.foreachBatch(clean).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def routed_lines(spark: SparkSession, root: str) -> DataFrame:
    """The routed lines of all runs."""
    return read_every_version(spark, root, "routes", ROUTES)
