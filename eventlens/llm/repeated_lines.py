"""Removal of lines that many documents share, with levelled sorted runs of line hashes.

The hashes of all long lines are kept in runs: tables sorted by hash, with the number of
documents that hold each line so far and the largest id among them. A new batch of documents
is merged against the runs: lines that none of them holds are new, known ones go on from
their latest count. Both make a run of the batch's own at level 0. When a level has four
runs, they are compacted into one of the next level, so a line is rewritten only a few times
however many batches come. Runs can be kept, so that later batches are judged against all
earlier ones without reading these documents again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import work_path
from eventlens.sources.staging import stage_table

BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FANOUT = 4  # runs of one level that are merged into the next
BATCHES = 4  # batches into which a whole corpus is dealt
HASH = ["hash", "check"]


def line_key(line: Column) -> Column:
    """What two lines are compared by: no blanks at the ends, A-Z as a-z."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


class LineRuns:
    """Runs of line hashes in a folder that all executors share.

    The folder also lists which runs count, after every batch. A batch that stops halfway
    leaves the list as it was, and a new object on the same folder goes on from there.
    Runs that were compacted are left to the storage's expiry rules.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        newest = None
        try:
            newest = self._listed().orderBy(F.desc("added")).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        self.added = newest.added if newest else 0
        self.levels: list[list[str]] = newest.levels if newest else [[]]

    def _listed(self) -> DataFrame:
        return self.spark.read.schema("added int, batch string, levels array<array<string>>").parquet(f"{self.folder}/levels")

    def _write(self, run: DataFrame) -> str:
        name = f"run-{uuid.uuid4().hex}"
        run.sortWithinPartitions(*HASH).write.parquet(f"{self.folder}/{name}")
        return name

    def _read(self, names: list[str]) -> DataFrame:
        return self.spark.read.parquet(*(f"{self.folder}/{name}" for name in names))

    @staticmethod
    def _latest(runs: DataFrame) -> DataFrame:
        """One row for each line. Counts only grow, so the largest is the latest."""
        return runs.groupBy(*HASH).agg(F.max("documents").alias("documents"), F.max("last_id").alias("last_id"))

    def add(self, lines: DataFrame, batch: str | None = None) -> None:
        """Add a batch: rows (id, hash, check) of documents that no earlier batch held.

        A batch whose name was added before is left out, so a job that failed later on can be run again.
        """
        if batch is not None and self.added and not self._listed().filter(F.col("batch") == batch).isEmpty():
            return
        run = lines.select("id", *HASH).distinct().groupBy(*HASH).agg(F.count("*").alias("documents"), F.max("id").alias("last_id"))
        names = [name for level in self.levels for name in level]
        if names:
            earlier = self._read(names).select(*HASH, F.col("documents").alias("before"), F.col("last_id").alias("before_id"))
            run = run.join(earlier, HASH, "left").groupBy(*HASH).agg(
                (F.max("documents") + F.coalesce(F.max("before"), F.lit(0))).alias("documents"), F.greatest(F.max("last_id"), F.max("before_id")).alias("last_id"))
        levels = [[*self.levels[0], self._write(run)], *self.levels[1:]]
        for level, names in enumerate(levels):
            if len(names) < FANOUT:
                break
            if level + 1 == len(levels):
                levels.append([])
            levels[level + 1] = [*levels[level + 1], self._write(self._latest(self._read(names)))]
            levels[level] = []
        self.levels, self.added = levels, self.added + 1
        names = F.array(*(F.array(*map(F.lit, level)).cast("array<string>") for level in levels))
        self.spark.range(1).select(F.lit(self.added).alias("added"), F.lit(batch).cast("string").alias("batch"), names.alias("levels")).write.mode("append").parquet(f"{self.folder}/levels")

    def repeated(self, documents: int) -> DataFrame:
        """Lines that at least so many documents hold: hash, check and last_id."""
        return self._latest(self._read([name for level in self.levels for name in level]).filter(F.col("documents") >= documents)).select(*HASH, "last_id")


def _without(lines: Column, places: Column) -> Column:
    """lines without those at `places` (from 0, ascending), put together from the stretches between them."""
    def stretch(i: Column) -> Column:
        begin = F.when(i == 0, 0).otherwise(F.get(places, i - 1) + 1)
        end = F.when(i == F.size(places), F.size(lines)).otherwise(F.get(places, i))
        return F.slice(lines, begin + 1, end - begin)
    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(places)), stretch))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", documents: int = 5, length: int = 40, runs: LineRuns | None = None, batch: str | None = None) -> DataFrame:
    """docs with the lines that many documents share left only in the document with the largest id.

    Texts are split at line feeds. Two lines are the same if they are so without blanks at
    the ends and with A-Z as a-z. A line of at least `length` characters that stands in at
    least `documents` documents stays, as often as it stands there, in the one with the
    largest id, and goes from all others.

    With `runs`, docs are a new batch (of the name `batch`) and are judged together with all
    documents added before. What was returned for these is not changed: a line that becomes
    too common only now stays there. No document may come in two batches.

    Returns the columns of docs with the shorter texts, and n_lines and n_dropped, which
    replace columns of these names. A null or
    empty text has one empty line and comes back empty. Rows that share an id are one
    document. A null id counts as one document and as smaller than any other. An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row"))
    long_lines = docs.filter(F.length(text_col) >= length).select(
        key.alias("key"), F.pmod(F.xxhash64(id_col), F.lit(BATCHES)).cast("int").alias("batch"), F.posexplode(F.split(text_col, "\n")).alias("place", "line"))
    long_lines = long_lines.filter(F.length("line") >= length).withColumn("line", line_key(F.col("line"))).filter(F.length("line") >= length)
    path = work_path(spark, "long_lines")
    long_lines.select("key.*", "place", F.xxhash64("line").alias("hash"), F.hash("line").alias("check"), "batch").write.partitionBy("batch").parquet(path)
    kind = docs.schema[id_col].dataType.simpleString()
    long_lines = spark.read.schema(f"id {kind}, row long, place int, hash long, check int, batch int").parquet(path)

    if runs is None:
        runs = LineRuns(spark, work_path(spark, "line_runs"))
        for part in range(BATCHES):
            runs.add(long_lines.filter(F.col("batch") == part))
    else:
        runs.add(long_lines, batch)
    dropped = long_lines.join(runs.repeated(documents), HASH).filter(~F.col("id").eqNullSafe(F.col("last_id")))
    dropped = stage_table(dropped.groupBy("row").agg(F.sort_array(F.collect_set("place")).alias("_places")).withColumnRenamed("row", "_row"), "dropped_lines")

    text = F.coalesce(F.col("_doc")[text_col], F.lit(""))
    rows = docs.select(F.struct("*").alias("_doc"), F.xxhash64(id_col, text_col).alias("_row")).join(dropped.hint("merge"), "_row", "left")
    # The one-element array makes the lines a variable, so a text is split once.
    shorter = F.transform(F.array(F.split(text, "\n")), lambda lines: F.array_join(_without(lines, F.col("_places")), "\n"))[0]
    new = {text_col: F.when(F.col("_places").isNull(), text).otherwise(shorter)}
    counts = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1, F.coalesce(F.array_size("_places"), F.lit(0))
    return rows.select(*(new.get(c, F.col("_doc")[c]).alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")), counts[0].cast("long").alias("n_lines"), counts[1].cast("long").alias("n_dropped"))


def line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines in each row of `documents`, lines dropped as repeated, and the digest of what is left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
