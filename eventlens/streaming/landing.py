"""Load landing files into the raw archive as they arrive, each line once."""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.operators.recovery import ARCHIVED, ingest_date, read_archive
from eventlens.sources.landing import number_lines
from eventlens.sources.staging import stage_table
from eventlens.streaming.source import landing_stream


def add_new_lines(text: DataFrame, deliveries: str, archive: str, before: Optional[DataFrame] = None) -> None:
    """Append to the archive the lines of one micro-batch that neither it nor `before` holds.

    A last line without a line feed may be unfinished, so it waits for a later delivery. Of lines
    that come more than once in the batch, the text of the oldest file counts. The rows added
    depend only on what the archive holds, so a batch that is run again after a stop adds what was
    still missing and nothing twice.
    """
    spark = text.sparkSession
    lines = number_lines(text, deliveries).filter("ended").withColumn("delivery", F.substring_index("source", "/", 1))
    lines = lines.withColumn("source", F.expr("substr(source, length(delivery) + 2)"))
    first = lines.groupBy("source", "line").agg(F.min_by("raw", F.struct("modified", "delivery")).alias("raw"))
    first = stage_table(first.withColumn("ingest_date", ingest_date(F.col("source"))), "landed_lines")

    # Only the days of this batch are looked up in the archive.
    days = [r[0] for r in first.select("ingest_date").distinct().collect()]
    same_days = F.col("ingest_date").isin([d for d in days if d]) | (F.col("ingest_date").isNull() if None in days else F.lit(False))
    new = first.join(read_archive(spark, archive).filter(same_days), ["source", "line"], "left_anti")
    if before is not None:
        new = new.join(before, ["source", "line"], "left_anti")
    stage_table(new, "new_lines").write.mode("append").partitionBy("ingest_date").parquet(archive)


def start_landing_load(spark: SparkSession, deliveries: str, archive: str, checkpoint: str, before: Optional[DataFrame] = None,
                       available_now: bool = False, max_files_per_trigger: Optional[int] = None) -> StreamingQuery:
    """Watch `deliveries`, which holds one folder of JSONL files for each delivery, and archive their new lines.

    A line is known by its file's path within the delivery and its number. Lines in `before`
    (source, line), such as an older archive elsewhere, count as archived. Archived lines
    are never changed, even where a later delivery differs or is shorter.
    """
    # The archive's folder is there from the start, so other jobs can watch it before the first line arrives.
    spark.createDataFrame([], ARCHIVED).write.mode("append").partitionBy("ingest_date").parquet(archive)
    writer = landing_stream(spark, deliveries, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, _: add_new_lines(batch, deliveries, archive, before))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
