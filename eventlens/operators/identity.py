"""Identity history, resolution and conflicts; serving profiles and dashboards."""

from __future__ import annotations

import datetime as dt
import math
from typing import Union

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.plan import settle
from eventlens.sources.staging import stage_table


def identity_map(events: DataFrame) -> DataFrame:
    """Runs of the user each visitor was identified as, with half-open validity intervals.

    Input: canonical events. identify events with tenant, visitor, user and
    received_at, ordered per visitor by (received_at, source, line); a change
    of user starts a run. valid_to is the next run's valid_from (null: open).
    Windows are partitioned by visitor and only see identify events.
    """
    ids = settle(events.select("source", "line", "tenant_id", "anonymous_id", "user_id", "type", "received_at")).where(
        (F.col("type") == "identify") & F.col("tenant_id").isNotNull() & F.col("anonymous_id").isNotNull()
        & F.col("user_id").isNotNull() & F.col("received_at").isNotNull())
    w = Window.partitionBy("tenant_id", "anonymous_id").orderBy("received_at", "source", "line")
    marked = ids.select("*", F.coalesce(F.lag("user_id").over(w) != F.col("user_id"), F.lit(True)).alias("_new"))
    runs = marked.select("*", F.sum(F.col("_new").cast("int")).over(w).alias("_run"))
    per_run = runs.groupBy("tenant_id", "anonymous_id", "_run").agg(
        F.first("user_id").alias("user_id"),
        F.min_by(F.struct("received_at", "source", "line"), F.struct("received_at", "source", "line")).alias("_f"),
    )
    w2 = Window.partitionBy("tenant_id", "anonymous_id").orderBy("_run")
    return per_run.select(
        "tenant_id", "anonymous_id", "user_id", F.col("_f.received_at").alias("valid_from"),
        F.lead(F.col("_f.received_at")).over(w2).alias("valid_to"),
        F.col("_f.source").alias("first_source"), F.col("_f.line").alias("first_line"),
    )


def resolve_identity(events: DataFrame, identities: DataFrame, backfill: bool = False) -> DataFrame:
    """Attach resolved_user and resolved_by ('event', 'map', 'backfill') to events with a visitor.

    The user of a visitor at an event's received_at is the one of the last run that began until
    then. Events and beginnings of runs are put in one order per visitor and hour, and an hour starts
    with the last user of the hours before it, so neither long histories nor busy visitors are paired
    or sorted as a whole. With backfill, each visitor's earliest run also covers all time before it.
    """
    visitor = ["tenant_id", "anonymous_id"]
    ev = settle(events.select("source", "line", *visitor, "user_id", "received_at")).where(
        F.col("tenant_id").isNotNull() & F.col("anonymous_id").isNotNull())
    begun = F.struct(F.col("valid_from").alias("at"), F.col("first_source").alias("source"), F.col("first_line").alias("line"))
    runs = identities.select(*visitor, begun.alias("begun"), F.col("user_id").alias("mapped"), F.lit(None).cast("struct<source: string, line: bigint, user_id: string>").alias("event"))
    # An event comes after all runs that began at its time, as nulls are ordered last.
    seen = F.struct(F.col("received_at").alias("at"), F.lit(None).cast("string").alias("source"), F.lit(None).cast("bigint").alias("line"))
    rows = runs.unionByName(ev.select(*visitor, seen.alias("begun"), F.lit(None).cast("string").alias("mapped"), F.struct("source", "line", "user_id").alias("event")))
    rows = stage_table(rows.withColumn("hour", F.date_trunc("hour", "begun.at")), "visitor_timelines")

    of_runs = rows.where("mapped IS NOT NULL").groupBy(*visitor, "hour").agg(F.min_by("mapped", "begun").alias("first"), F.max_by("mapped", "begun").alias("last"))
    hours = rows.where("event IS NOT NULL").select(*visitor, "hour").distinct().join(of_runs, [*visitor, "hour"], "full_outer")
    order = Window.partitionBy(*visitor).orderBy("hour")
    hours = hours.where("hour IS NOT NULL").select(
        *visitor, "hour", F.last("last", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.first("first", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("earliest"))
    within = Window.partitionBy(*visitor, "hour").orderBy("begun.at", F.col("begun.source").asc_nulls_last(), "begun.line").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("current", F.last("mapped", ignorenulls=True).over(within)).where("event IS NOT NULL").join(hours, [*visitor, "hour"], "left")
    own, mapped = F.col("event.user_id"), F.coalesce("current", "earlier")
    before = F.col("earliest") if backfill else F.lit(None).cast("string")
    how = F.when(own.isNotNull(), "event").when(mapped.isNotNull(), "map").when(before.isNotNull(), "backfill")
    return rows.select("event.source", "event.line", *visitor, "event.user_id", F.coalesce(own, mapped, before).alias("resolved_user"), how.alias("resolved_by"))


def identity_conflicts(identities: DataFrame) -> DataFrame:
    """Visitors whose history names two or more users."""
    order = F.struct("valid_from", "first_source", "first_line")
    g = identities.groupBy("tenant_id", "anonymous_id").agg(
        F.array_sort(F.collect_set("user_id")).alias("users"),
        F.count(F.lit(1)).alias("runs"),
        F.bool_or(F.coalesce(F.col("valid_from") == F.col("valid_to"), F.lit(False))).alias("simultaneous"),
        F.sort_array(F.collect_list(order)).alias("_order"),
    )
    return g.where(F.size("users") >= 2).select(
        "tenant_id", "anonymous_id", "users", F.col("runs").cast("bigint"), "simultaneous",
        F.array_min(F.transform(F.slice("_order", 2, 1 << 30), lambda o: o["valid_from"])).alias("first_change"),
    )


def _ts(v: Union[str, dt.datetime, Column]) -> Column:
    if isinstance(v, Column):
        return v
    return F.lit(v).cast("timestamp")


def recent_behaviour(events: DataFrame, as_of, horizon: str = "24 hours") -> DataFrame:
    """Per visitor: events, counts by type, last seen, last path and user within (as_of - horizon, as_of].

    Input: canonical events with is_copy (keep_first); later copies are left out.
    """
    t_end = _ts(as_of)
    t_start = t_end - F.expr(f"INTERVAL {horizon}")
    ev = settle(events.select("source", "line", "tenant_id", "anonymous_id", "user_id", "type", "path",
                              "received_at", "is_copy")).where(
        F.col("tenant_id").isNotNull() & F.col("anonymous_id").isNotNull() & ~F.col("is_copy")
        & (F.col("received_at") > t_start) & (F.col("received_at") <= t_end))
    order = F.struct("received_at", "source", "line")
    by_type = ev.where(F.col("type").isNotNull()).groupBy("tenant_id", "anonymous_id", "type") \
        .agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("tenant_id", "anonymous_id").agg(F.map_from_entries(F.collect_list(F.struct("type", "n"))).alias("by_type"))
    prof = ev.groupBy("tenant_id", "anonymous_id").agg(
        F.count(F.lit(1)).alias("events"), F.max("received_at").alias("last_seen"),
        F.max_by(F.col("path"), F.when(F.col("path").isNotNull(), order)).alias("last_path"),
        F.max_by(F.col("user_id"), F.when(F.col("user_id").isNotNull(), order)).alias("user_id"),
    )
    j = prof.join(by_type, ["tenant_id", "anonymous_id"], "left")
    return j.select("tenant_id", "anonymous_id", F.col("events").cast("bigint"),
                    F.coalesce("by_type", F.create_map().cast("map<string,bigint>")).alias("by_type"),
                    "last_seen", "last_path", "user_id")


def dashboard_rollup(accepted: DataFrame, grain: str = "hour", approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Events and distinct visitors per (tenant, bucket, type), plus a type-null total per (tenant, bucket).

    approx=True estimates distinct visitors with HyperLogLog sketches (relative
    standard deviation rsd). A sketch grows with its visitors up to a fixed size, and
    tasks with many groups sort them and hold one sketch at a time.
    """
    if grain not in ("hour", "day"):
        raise ValueError("grain must be 'hour' or 'day'")
    rows = accepted.select("tenant_id", F.date_trunc(grain, "received_at").alias("bucket"), "type", "anonymous_id")
    precision = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    visitors = F.hll_sketch_estimate(F.hll_sketch_agg("anonymous_id", precision)) if approx else F.count_distinct("anonymous_id")
    g = rows.groupingSets([["tenant_id", "bucket", "type"], ["tenant_id", "bucket"]], "tenant_id", "bucket", "type") \
        .agg(F.count(F.lit(1)).alias("events"), visitors.alias("visitors"))
    return g.select("tenant_id", "bucket", "type", F.col("events").cast("bigint"), F.col("visitors").cast("bigint"))
