"""Carry out deletion requests: find a subject's rows in every store, write the stores without
them, and keep a register of erased ids that later replays, retries and exports consult.

A subject is a user of one tenant. To it belong all events with its user id, and those of every
anonymous visitor that was seen with this user id.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions import variant as V
from eventlens.functions.plan import settle
from eventlens.operators import audit as A
from eventlens.operators.clean import canonicalise
from eventlens.operators.parse import parse_lines
from eventlens.sources.landing import content_lines, drop_content_lines
from eventlens.sources.staging import stage_table
from eventlens.sources.versions import publish, read_published

REGISTER = "tenant_id string, field string, id string, user_id string, request_source string, request_line bigint"
OWNERS = ("tenant_id", "user_id", "anonymous_id")


def event_owners(parsed: DataFrame) -> DataFrame:
    """source, line, tenant_id, user_id, anonymous_id, type and request of each parsed event."""
    ev = canonicalise(parsed)
    request = V.trimmed_id(V.key(F.when(V.as_map(F.col("props")).isNotNull(), F.col("props")), "request"))
    return settle(ev.select("source", "line", *OWNERS, "type", request.alias("request")))


def requested_ids(base: DataFrame) -> DataFrame:
    """The ids that delete_all_data requests among the rows of event_owners cover, in the form of REGISTER.

    field tells whether id is the subject's own `user_id` or a linked `anonymous_id`; user_id names the
    subject, and request_source and request_line locate its first request.
    """
    requests = base.where((F.col("type") == "privacy_request") & (F.col("request") == "delete_all_data"))
    subjects = requests.where("tenant_id IS NOT NULL AND user_id IS NOT NULL").groupBy("tenant_id", "user_id").agg(F.min(A.location()).alias("first"))
    seen = base.where("anonymous_id IS NOT NULL").select(*OWNERS).distinct().join(subjects, ["tenant_id", "user_id"])
    own = subjects.select("tenant_id", F.lit("user_id").alias("field"), F.col("user_id").alias("id"), "user_id", "first.source", "first.line")
    linked = seen.select("tenant_id", F.lit("anonymous_id").alias("field"), F.col("anonymous_id").alias("id"), "user_id", "first.source", "first.line")
    return own.union(linked).toDF(*(c.split()[0] for c in REGISTER.split(", ")))


def rows_of_subjects(rows: DataFrame, ids: DataFrame, *keys: str) -> DataFrame:
    """One row for each of `rows` and each subject it belongs to: its keys, tenant_id, user_id (the subject's) and the request.

    Ids are compared exactly; a row without a tenant belongs to nobody.
    """
    either = F.explode(F.array(*(F.struct(F.lit(f).alias("field"), F.col(f).alias("id")) for f in OWNERS[1:])))
    held = rows.select(*keys, "tenant_id", either.alias("held")).select(*keys, "tenant_id", "held.*").where("id IS NOT NULL")
    return held.join(ids, ["tenant_id", "field", "id"]).select(*keys, "tenant_id", "user_id", "request_source", "request_line").distinct()


def without_erased(events: DataFrame, ids: DataFrame) -> DataFrame:
    """The events that belong to no subject in the register `ids`."""
    for field in OWNERS[1:]:
        erased = ids.where(F.col("field") == field).select("tenant_id", F.col("id").alias(field)).distinct()
        events = events.join(erased, ["tenant_id", field], "left_anti")
    return events


def privacy_erasure(parsed: DataFrame, archive: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(erased, remaining) for every deletion request.

    erased: one row per (erased line, subject) with the subject's first request.
    remaining: every line of the archive (source, line, raw) that is not erased, as it was
    received, blank and malformed ones included.
    """
    base = stage_table(event_owners(parsed), "event_owners")
    erased = rows_of_subjects(base, requested_ids(base), "source", "line")
    return erased, archive.join(erased.select("source", "line"), ["source", "line"], "left_anti")


@dataclass(frozen=True)
class Stores:
    """The stores that hold events: archived lines (source, line, raw), landing files (source, content),
    warehouse rows (wh_id and the ids) and dead letters (dl_id, source, line, raw)."""
    archive: DataFrame
    landing: DataFrame
    warehouse: DataFrame
    dead_letters: DataFrame


def erase_everywhere(stores: Stores, root: str) -> DataFrame:
    """Write all stores without the rows of subjects whose deletion the archive requests.

    The new `archive`, `landing`, `warehouse` and `dead_letters`, and the register `erased_ids`
    with all earlier entries, become the next version under `root`, all at once (see read_published).
    Returned is one row per (stored row, subject): store, row_id (wh_id or dl_id), source
    and line (not for the warehouse), tenant_id and user_id of the subject.
    """
    spark = stores.archive.sparkSession
    archived = stage_table(event_owners(parse_lines(stores.archive)), "event_owners")
    ids = stage_table(requested_ids(archived), "requested_ids")
    # A file is one row, so its lines are spread before they are parsed; one pass serves every later use.
    landed = event_owners(parse_lines(content_lines(stores.landing).repartition("source", "line")))
    # A dead letter is read as line dl_id, as several may stand for one line.
    letters = event_owners(parse_lines(stores.dead_letters.select(F.lit("").alias("source"), F.col("dl_id").alias("line"), "raw")))
    letters = rows_of_subjects(letters.withColumnRenamed("line", "dl_id"), ids, "dl_id")
    found = {
        "archive": rows_of_subjects(archived, ids, "source", "line"),
        "landing": rows_of_subjects(landed, ids, "source", "line"),
        "warehouse": rows_of_subjects(stores.warehouse, ids, "wh_id").withColumnRenamed("wh_id", "row_id"),
        "dead_letters": letters.join(stores.dead_letters.select("dl_id", "source", "line"), "dl_id").withColumnRenamed("dl_id", "row_id"),
    }
    columns = {"row_id": "bigint", "source": "string", "line": "bigint", "tenant_id": "string", "user_id": "string"}
    erased = [rows.select(F.lit(store).alias("store"), *(F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c) for c, t in columns.items())) for store, rows in found.items()]
    erased = stage_table(reduce(DataFrame.union, erased), "erased_rows")

    gone = lambda store, *columns: erased.where(F.col("store") == store).select(*columns).distinct()
    known = read_published(spark, root, "erased_ids", otherwise=spark.createDataFrame([], REGISTER))
    publish(spark, root, {
        "archive": stores.archive.join(gone("archive", "source", "line"), ["source", "line"], "left_anti").select(stores.archive.columns),
        "landing": drop_content_lines(stores.landing, gone("landing", "source", "line")),
        "warehouse": stores.warehouse.join(gone("warehouse", F.col("row_id").alias("wh_id")), "wh_id", "left_anti").select(stores.warehouse.columns),
        "dead_letters": stores.dead_letters.join(gone("dead_letters", F.col("row_id").alias("dl_id")), "dl_id", "left_anti").select(stores.dead_letters.columns),
        "erased_ids": known.union(ids).distinct(),
    })
    return erased
