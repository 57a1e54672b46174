"""Raw archive, reconciliation against the warehouse, replay, dead-letter retry and export."""

from __future__ import annotations

import json
import os
from functools import reduce
from typing import Optional, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.text import utf8_bytes
from eventlens.sources.staging import stage_table
from eventlens.sources.versions import publish

ARCHIVED = "source string, line bigint, raw string, ingest_date date"
INGEST_DATE = r"dt=(\d{4}-\d{2}-\d{2})"


def ingest_date(source: Column) -> Column:
    """The landing date from the dt=YYYY-MM-DD segment of a landing path."""
    return F.to_date(F.nullif(F.regexp_extract(source, INGEST_DATE, 1), F.lit("")))


def archive_raw(lines: DataFrame, path: str) -> None:
    """Store every line unchanged (blank and malformed included) partitioned by ingest_date.

    Dynamic partition overwrite replaces exactly the dates being written, so
    writing a date again replaces it and never adds copies.
    """
    spark = lines.sparkSession
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        lines.select("source", "line", "raw", ingest_date(F.col("source")).alias("ingest_date")) \
            .write.mode("overwrite").partitionBy("ingest_date").parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


def read_archive(spark, path: str, start_date=None, end_date=None) -> DataFrame:
    """Archived lines with start_date <= ingest_date <= end_date (inclusive; None is open); pruned by partition.

    An archive that holds no line yet, or whose folder is not there yet, is empty.
    """
    try:
        df = spark.read.schema(ARCHIVED).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        df = spark.createDataFrame([], ARCHIVED)
    if start_date is not None:
        df = df.where(F.col("ingest_date") >= F.lit(start_date).cast("date"))
    if end_date is not None:
        df = df.where(F.col("ingest_date") <= F.lit(end_date).cast("date"))
    return df.select("source", "line", "raw", "ingest_date")


def retention_expired_dates(archive: DataFrame, as_of, retention_days: int = 365) -> DataFrame:
    """Archive dates older than as_of - retention_days, with their line count and bytes."""
    cutoff = F.date_sub(F.lit(as_of).cast("date"), retention_days)
    return archive.where(F.col("ingest_date") < cutoff).groupBy("ingest_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), F.sum(utf8_bytes(F.col("raw"))).cast("bigint").alias("bytes"))


def reconcile_counts(raw_events: DataFrame, cleaned: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Per (tenant, day): raw first copies, those of them accepted, stored distinct ids, gap and loss rate.

    raw_events: enriched canonical events with is_copy. Each side is aggregated
    to one row per tenant and day before the full outer joins.
    """
    firsts = raw_events.where(F.col("tenant_id").isNotNull() & F.col("received_at").isNotNull() & ~F.col("is_copy"))
    raw = firsts \
        .groupBy("tenant_id", F.to_date("received_at").alias("day")).agg(F.count(F.lit(1)).alias("raw_events"))
    acc = cleaned.where(F.col("route") == "accepted").join(firsts.select("source", "line"), ["source", "line"], "left_semi") \
        .groupBy("tenant_id", F.to_date("received_at").alias("day")).agg(F.count(F.lit(1)).alias("accepted"))
    st = warehouse.groupBy("tenant_id", F.to_date("received_at").alias("day")).agg(F.count_distinct("event_id").alias("stored"))
    j = raw.join(acc, ["tenant_id", "day"], "full_outer").join(st, ["tenant_id", "day"], "full_outer")
    a = F.coalesce("accepted", F.lit(0))
    s = F.coalesce("stored", F.lit(0))
    return j.select("tenant_id", "day", F.coalesce("raw_events", F.lit(0)).cast("bigint").alias("raw_events"),
                    a.cast("bigint").alias("accepted"), s.cast("bigint").alias("stored"),
                    (a - s).cast("bigint").alias("gap"), F.when(a > 0, (a - s) / a).alias("loss_rate"))


COMPARED = ("type", "anonymous_id", "user_id")


def reconcile_events(accepted: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Label each (tenant_id, event_id) matched, missing, extra or changed between two pipelines."""
    left = accepted.groupBy("tenant_id", "event_id").agg(
        F.count(F.lit(1)).alias("left_rows"), *[F.first(c).alias("l_" + c) for c in COMPARED])
    right = warehouse.select("tenant_id", "event_id", *[F.col(c).alias("r_" + c) for c in COMPARED])
    j = left.join(right, ["tenant_id", "event_id"], "full_outer")
    diffs = [(~F.col("l_" + c).eqNullSafe(F.col("r_" + c))) & F.col("left_rows").isNotNull() for c in COMPARED]
    per_row = j.select("tenant_id", "event_id", "left_rows",
                       F.col("r_type").isNotNull().alias("_r"),  # warehouse type is never null
                       *[d.alias("d_" + c) for d, c in zip(diffs, COMPARED)])
    g = per_row.groupBy("tenant_id", "event_id").agg(
        F.max("left_rows").alias("left_rows"), F.count_if("_r").alias("right_rows"),
        *[F.bool_or("d_" + c).alias("d_" + c) for c in COMPARED])
    changed = F.array_compact(F.array(*[F.when(F.col("d_" + c) & (F.col("right_rows") > 0), F.lit(c)) for c in COMPARED]))
    lr = F.coalesce("left_rows", F.lit(0)).cast("bigint")
    status = F.when(F.col("right_rows") == 0, F.lit("missing")).when(lr == 0, F.lit("extra")) \
        .when(F.size(changed) > 0, F.lit("changed")).otherwise(F.lit("matched"))
    return g.select("tenant_id", "event_id", status.alias("status"), lr.alias("left_rows"),
                    F.col("right_rows").cast("bigint"), F.when(status == "changed", changed)
                    .otherwise(F.array().cast("array<string>")).alias("changed_fields"))


def replay_missing(accepted: DataFrame, warehouse: DataFrame, start, end) -> DataFrame:
    """Accepted events with start <= received_at < end whose (tenant_id, event_id) the warehouse lacks."""
    cand = accepted.where((F.col("received_at") >= F.lit(start).cast("timestamp"))
                          & (F.col("received_at") < F.lit(end).cast("timestamp")))
    return cand.join(warehouse.select("tenant_id", "event_id"), ["tenant_id", "event_id"], "left_anti")


def append_missing(accepted: DataFrame, warehouse: DataFrame, start, end, dest: str) -> DataFrame:
    """Append to the table at `dest` the rows that :func:`replay_missing` finds; returns the rows added.

    Rows that `dest` already holds count as stored, so a second run with the same range adds nothing.
    """
    spark = accepted.sparkSession
    spark.createDataFrame([], accepted.schema).write.mode("append").parquet(dest)  # the first run has no table yet
    keys = ("tenant_id", "event_id")
    stored = warehouse.select(*keys).unionByName(spark.read.parquet(dest).select(*keys))
    added = stage_table(replay_missing(accepted, stored, start, end), "replayed")
    added.write.mode("append").parquet(dest)
    return added


def repair_warehouse(accepted: DataFrame, warehouse: DataFrame, root: str) -> DataFrame:
    """Bring the warehouse in line with the accepted events, which hold one row per (tenant_id, event_id).

    Missing events are inserted, rows that differ in type or ids take the accepted values, and of
    several rows for one event only that with the smallest wh_id stays. Warehouse events that were never
    accepted are left as they are, for people to look into. Published under `root`, all at once, are
    the repaired `warehouse` and these rows (`review`); see read_published.

    Returns one row per event: action ('insert', 'update', 'keep' or 'review'), removed_rows, and
    type, anonymous_id and user_id after the repair.
    """
    keys = ["tenant_id", "event_id"]
    stored = warehouse.select(*keys, F.struct(*(c for c in warehouse.columns if c not in keys)).alias("row"), F.row_number().over(Window.partitionBy(keys).orderBy("wh_id")).alias("copy"))
    truth = accepted.select(*keys, F.struct(*COMPARED, "ts", "received_at", "properties_redacted").alias("truth"))
    both = stage_table(stored.join(truth, keys, "full_outer"), "warehouse_and_truth")

    last_id, last_batch = warehouse.agg(F.max("wh_id"), F.max("batch_id")).first()
    own = {  # a new row's values for columns that the accepted event doesn't have
        "wh_id": F.monotonically_increasing_id() + F.lit((last_id or 0) + 1), "batch_id": F.lit((last_batch or 0) + 1),
        "consumed_at": F.current_timestamp(), "properties": F.coalesce("truth.properties_redacted", F.lit("{}")),
        "ts": F.col("truth.ts"), "received_at": F.col("truth.received_at")}
    types = dict(warehouse.dtypes)
    value = lambda c: (F.when(F.col("truth").isNotNull(), F.col(f"truth.{c}")).otherwise(F.col(f"row.{c}")) if c in COMPARED
                       else F.when(F.col("row").isNull(), own.get(c, F.lit(None))).otherwise(F.col(f"row.{c}")))
    repaired = both.where("row IS NULL OR truth IS NULL OR copy = 1").select(*(F.col(c) if c in keys else value(c).cast(types[c]).alias(c) for c in warehouse.columns))
    review = both.where("truth IS NULL").select(*(F.col(c) if c in keys else F.col(f"row.{c}").alias(c) for c in warehouse.columns))
    publish(warehouse.sparkSession, root, {"warehouse": repaired, "review": review})

    differs = reduce(Column.__or__, (~F.col(f"row.{c}").eqNullSafe(F.col(f"truth.{c}")) for c in COMPARED))
    action = F.when(F.col("row").isNull(), "insert").when(F.col("truth").isNull(), "review").when(differs, "update").otherwise("keep")
    after = F.struct(*(value(c).alias(c) for c in COMPARED))
    events = both.select(*keys, action.alias("action"), F.coalesce("copy", F.lit(1)).alias("copy"), after.alias("after"))
    # `update` sorts after `keep`, and an event's other rows all share one action.
    events = events.groupBy(keys).agg(F.max("action").alias("action"), (F.count("*") - 1).alias("more"), F.min_by("after", "copy").alias("after"))
    return events.select(*keys, "action", F.when(F.col("action") == "review", 0).otherwise(F.col("more")).cast("bigint").alias("removed_rows"), "after.*")


def retry_status(route: Column, attempt: Column, max_attempts: int) -> Column:
    return F.when(route.isin("accepted", "privacy"), F.lit("recovered")) \
        .when(attempt >= max_attempts, F.lit("exhausted")).otherwise(F.lit("pending"))


def export_range(cleaned: DataFrame, tenant: str, start, end, columns: Sequence[str], fmt: str, dest: str,
                 manifest: Optional[str] = None) -> DataFrame:
    """Write one tenant's accepted rows in [start, end) with the listed columns; every argument is required.

    Records tenant, range, columns and format in a manifest file beside the export.
    """
    args = {"tenant": tenant, "start": start, "end": end, "columns": columns, "format": fmt, "destination": dest}
    missing = [k for k, v in args.items() if v is None or (hasattr(v, "__len__") and len(v) == 0)]
    if missing:
        raise ValueError(f"export needs every argument; missing or empty: {', '.join(missing)}")
    if fmt not in ("parquet", "csv", "json"):
        raise ValueError("format must be parquet, csv or json")
    unknown = [c for c in columns if c not in cleaned.columns or c in ("raw", "reason", "route")]
    if unknown:
        raise ValueError(f"unknown export columns: {', '.join(unknown)}")
    rows = cleaned.where((F.col("route") == "accepted") & (F.col("tenant_id") == F.lit(tenant))
                         & (F.col("received_at") >= F.lit(start).cast("timestamp"))
                         & (F.col("received_at") < F.lit(end).cast("timestamp"))).select(*columns)
    writer = rows.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.format(fmt).save(dest)
    record = {"tenant": tenant, "start": str(start), "end": str(end), "columns": list(columns), "format": fmt,
              "destination": dest}
    spark = cleaned.sparkSession
    spark.createDataFrame([(json.dumps(record),)], "value string").coalesce(1).write.mode("overwrite") \
        .text(manifest or os.path.join(dest.rstrip("/") + "_manifest"))
    return spark.read.format(fmt).options(**({"header": "true", "inferSchema": "false"} if fmt == "csv" else {})) \
        .schema(rows.schema).load(dest) if fmt != "parquet" else spark.read.parquet(dest)


# The archive read back over its full date range, in DuckDB SQL over event_lines:
# every row unchanged, with the date of the dt=YYYY-MM-DD path segment.
ARCHIVED_LINES_SQL = """
SELECT source, line, raw,
       TRY_CAST(NULLIF(regexp_extract(source, 'dt=(\\d{4}-\\d{2}-\\d{2})', 1), '') AS DATE) AS ingest_date
FROM event_lines
"""

# Archive dates outside a 365-day retention window ending 2027-03-15, in DuckDB SQL over
# event_lines: line count (blank lines included) and UTF-8 bytes per date.
EXPIRED_ARCHIVE_DATES_SQL = """
SELECT ingest_date, count(*) AS lines, sum(strlen(raw)) AS bytes
FROM (
  SELECT raw, TRY_CAST(NULLIF(regexp_extract(source, 'dt=(\\d{4}-\\d{2}-\\d{2})', 1), '') AS DATE) AS ingest_date
  FROM event_lines
)
WHERE ingest_date < DATE '2027-03-15' - INTERVAL 365 DAY
GROUP BY ingest_date
"""
