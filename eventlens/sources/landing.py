"""Landing files: JSONL files that a gateway delivers, as numbered lines.

A line ends at a line feed or at the end of its file, and only the line feed is removed.
Lines count from 1 within each file, blank ones included. A file is known by its path below
the landing folder.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.plan import settle

BYTE_ORDER_MARK = "﻿"


def landing_text(reader, folder: str) -> DataFrame:
    """The text of all files under `folder` in file order, with the split each row was read from.

    `reader` is spark.read or spark.readStream. number_lines makes lines of the rows.
    """
    rows = reader.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    return rows.select(F.col("value").alias("raw"), *(F.col(f"_metadata.{c}").alias(c) for c in ("file_path", "file_block_start", "file_size", "file_modification_time")))


def source_of(file_path: Column, folder: str) -> Column:
    """The path below `folder` of a file that Spark names by its encoded address."""
    below = "/" + urlparse(folder).path.strip("/") + "/"
    path = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.instr(path, below) + len(below))


def number_lines(text: DataFrame, folder: str) -> DataFrame:
    """source, line, raw, ended and modified of the rows of landing_text, which may be one micro-batch.

    ended tells whether a line feed closes the line; the last line of a file that was copied
    only in part has none. Large files are read in splits, each by one task in file order. A line's
    number is its place in its split after the lines of all earlier splits, which are counted first.
    """
    rows = text.withColumn("row", F.monotonically_increasing_id())
    before = Window.partitionBy("file_path").orderBy("file_block_start")
    whole = Window.partitionBy("file_path")
    splits = rows.groupBy("file_path", "file_block_start", "file_size").agg(
        F.count("*").alias("lines"), F.min("row").alias("first_row"), F.sum(F.octet_length("raw")).alias("bytes"))
    # What a file holds besides its lines: a line feed after each but perhaps the last, and perhaps
    # a byte order mark of three bytes, which Spark's reader takes off.
    left = F.col("file_size") - F.sum(F.col("bytes") + F.col("lines")).over(whole)
    splits = splits.select("file_path", "file_block_start", "first_row", (F.sum("lines").over(before) - F.col("lines")).alias("earlier"),
                           F.sum("lines").over(whole).alias("last_line"), left.isin(0, 3).alias("closed"), (left >= 2).alias("marked"))
    rows = rows.join(splits, ["file_path", "file_block_start"]).withColumn("line", F.col("row") - F.col("first_row") + F.col("earlier") + 1)
    return rows.select(
        source_of(F.col("file_path"), folder).alias("source"), "line",
        F.when(F.col("marked") & (F.col("line") == 1), F.concat(F.lit(BYTE_ORDER_MARK), "raw")).otherwise(F.col("raw")).alias("raw"),
        (F.col("closed") | (F.col("line") < F.col("last_line"))).alias("ended"), F.col("file_modification_time").alias("modified"))


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of the JSONL files under `folder`: source, line, raw, ended and modified."""
    return number_lines(landing_text(spark.read, folder), folder)


def landing_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The source of every file under `folder`, one row each.

    Spark's readers pass over empty files, so the names come from the list of files that Spark
    makes before any read.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(folder).inputFiles()
    return spark.createDataFrame([(f,) for f in files], "path string").select(source_of(F.col("path"), folder).alias("source"))


def compare_with_archive(spark: SparkSession, folder: str, archive: DataFrame) -> DataFrame:
    """Line by line, how the landing files under `folder` differ from the archive's rows of the same files.

    status is `same`, `changed` (the texts differ), `new` (only the file has the line) or `missing`
    (only the archive has it; raw is null). Archived files that are not under `folder` are left out.
    """
    landed = read_landing(spark, folder).select("source", "line", "raw")
    archived = archive.join(landing_sources(spark, folder), "source", "left_semi").select("source", "line", F.col("raw").alias("archived"))
    status = (F.when(F.col("archived").isNull(), "new").when(F.col("raw").isNull(), "missing")
              .when(F.col("raw") == F.col("archived"), "same").otherwise("changed"))
    return landed.join(archived, ["source", "line"], "full_outer").select("source", "line", "raw", status.alias("status"))


def content_lines(files: DataFrame) -> DataFrame:
    """The lines of files that are stored as rows (source, content): source, line and raw."""
    files = settle(files.select("source", F.split("content", "\n", -1).alias("parts")))
    parts = F.col("parts")
    # Nothing follows the last line feed. Only the source goes with each line, never the whole file.
    lines = F.when(F.element_at(parts, -1) == "", F.slice(parts, F.lit(1), F.size(parts) - 1)).otherwise(parts)
    return files.select("source", F.posexplode(lines).alias("place", "raw")).select("source", (F.col("place") + 1).cast("long").alias("line"), "raw")


def drop_content_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """`files` (source, content and others) without the given lines (source, line); what stays is unchanged."""
    gone = lines.groupBy("source").agg(F.collect_set(F.col("line").cast("int")).alias("gone"))  # at most the lines of one file
    # A file is split once, and the places that stay are found by hashing, so the work grows with its lines only.
    rows = files.join(gone, "source", "left")
    rows = settle(rows.withColumn("parts", F.when(F.col("gone").isNotNull(), F.split("content", "\n", -1))))
    rows = settle(rows.withColumn("size", F.size("parts")).withColumn(
        "places", F.when(F.col("gone").isNotNull(), F.array_except(F.sequence(F.lit(1), F.size("parts")), "gone"))))
    line = lambda i: F.concat(F.element_at("parts", i), F.when(i < F.col("size"), F.lit("\n")).otherwise(F.lit("")))
    kept = F.array_join(F.transform("places", line), "")
    return rows.withColumn("content", F.when(F.col("gone").isNull(), F.col("content")).otherwise(kept)).select(files.columns)
