"""Cross-event audit rules (duplicates, bursts) and the audit outputs.

Shuffles: duplicates group by (tenant_id, event_id); bursts window by visitor
and hour, so a hot visitor is split across many tasks; the summary is a
ten-row aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.config import ACTION, BOT, CLASS_NAMES, DEFAULT_RULES, DUPLICATE, MALFORMED, RANK, Rules
from eventlens.functions.plan import settle
from eventlens.operators import rules as R
from eventlens.operators.parse import envelope_from_parsed

def location() -> Column:
    """The (source, line) struct that orders lines across files."""
    return F.struct(F.col("source"), F.col("line"))


# ---- duplicates ----------------------------------------------------------------

def duplicate_groups(ev: DataFrame, scope: str = "tenant") -> DataFrame:
    """Event ids seen on two or more lines, placed at the first line and listing every line.

    scope='tenant' groups by (tenant_id, event_id), a null tenant being its own
    group; scope='global' groups by event_id alone and reports the tenant of
    the last location. Lines with a null event_id are skipped. copies, first
    and last are algebraic and combine map-side; only the location list grows
    with the group.
    """
    keyed = settle(ev.select("source", "line", "event_id", "tenant_id")).where(F.col("event_id").isNotNull())
    keys = ["tenant_id", "event_id"] if scope == "tenant" else ["event_id"]
    aggs = [
        F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_list(location())).alias("locations"),
        F.min(location()).alias("first"),
    ]
    if scope != "tenant":
        aggs.append(F.max_by("tenant_id", location()).alias("tenant_id"))
    g = keyed.groupBy(*keys).agg(*aggs).where(F.col("copies") > 1)
    reason = F.concat(
        F.lit("event_id '"), F.col("event_id"), F.lit("' seen on "), F.col("copies").cast("string"),
        F.lit(" lines" if scope == "tenant" else " lines across the archive"), F.lit(": "),
        F.array_join(F.transform("locations", lambda l: F.concat(l["source"], F.lit(":"), l["line"].cast("string"))), ", "),
    )
    return g.select(
        F.col("first.source").alias("source"), F.col("first.line").alias("line"), "event_id", "tenant_id",
        "copies", "locations", F.lit(DUPLICATE).alias("class"), reason.alias("reason"),
        F.lit(ACTION[DUPLICATE]).alias("action"),
    )


# ---- bursts ----------------------------------------------------------------------

def page_views(ev: DataFrame) -> DataFrame:
    """Qualifying page views: type page_view, an anonymous id and a client time."""
    cols = settle(ev.select("source", "line", "tenant_id", "anonymous_id", "type", F.unix_micros("ts").alias("us")))
    return cols.where(
        (F.col("type") == "page_view") & F.col("anonymous_id").isNotNull() & F.col("us").isNotNull()
    ).drop("type")


def max_views_in_span(views: DataFrame, span_us: int, bucket_us: int = 3_600_000_000) -> DataFrame:
    """Per visitor, the largest number of views whose times lie within an inclusive span.

    Views are windowed by (visitor, time bucket) rather than by visitor, so a
    visitor with a huge share of the traffic still spreads over many tasks. A
    view within `span_us` after a bucket start is also copied into the previous
    bucket, where it only counts toward spans starting there, which keeps the
    count exact across bucket edges.
    """
    b = F.floor(F.col("us") / F.lit(bucket_us)).cast("bigint")
    home = views.select("tenant_id", "anonymous_id", "us", b.alias("bucket"), F.lit(True).alias("start"))
    edge = views.where((F.col("us") - b * F.lit(bucket_us)) <= F.lit(span_us)) \
        .select("tenant_id", "anonymous_id", "us", (b - 1).alias("bucket"), F.lit(False).alias("start"))
    both = home.unionByName(edge)
    w = Window.partitionBy("tenant_id", "anonymous_id", "bucket").orderBy("us").rangeBetween(0, span_us)
    counted = both.select("tenant_id", "anonymous_id", "start", F.count(F.lit(1)).over(w).alias("n"))
    return counted.where("start").groupBy("tenant_id", "anonymous_id").agg(F.max("n").alias("max_in_span"))


def bot_bursts(ev: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Visitors with more than burst_count page views within any burst_window span, at their first view."""
    views = page_views(ev)
    peak = max_views_in_span(views, rules.burst_window_us).where(F.col("max_in_span") > rules.burst_count)
    first = views.groupBy("tenant_id", "anonymous_id").agg(F.min(location()).alias("first"))
    j = peak.join(first, [peak.tenant_id.eqNullSafe(first.tenant_id), peak.anonymous_id == first.anonymous_id]) \
        .select(peak.tenant_id, peak.anonymous_id, "max_in_span", "first")
    reason = F.concat(
        F.lit("visitor '"), F.col("anonymous_id"), F.lit("' sent "), F.col("max_in_span").cast("string"),
        F.lit(f" page views within {rules.burst_window_s:g} s (more than {rules.burst_count})"),
    )
    return j.select(
        F.col("first.source").alias("source"), F.col("first.line").alias("line"), "tenant_id", "anonymous_id",
        F.col("max_in_span").cast("bigint").alias("max_in_1s"), F.lit(None).cast("string").alias("event_id"),
        F.lit(BOT).alias("class"), reason.alias("reason"), F.lit(ACTION[BOT]).alias("action"),
    )


# ---- the full audit ----------------------------------------------------------------

AUDIT_COLUMNS = ("source", "line", "event_id", "tenant_id", "class", "reason", "action", "seq")
BASE_KEEP = ("anonymous_id", "type", "ts", "received_at")


def audit_base(parsed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per non-blank line with everything the audit needs, from one parse.

    Columns: source, line, is_event, error, event_id, tenant_id, anonymous_id,
    type, ts, received_at, items (row-level findings). Jobs that derive several
    outputs store this once (see stage_table) and branch from it.
    """
    ev = envelope_from_parsed(parsed, every_line=True)
    rows = R.with_row_findings(ev, rules, keep=BASE_KEEP + ("is_event", "error"))
    return rows.withColumn("items", F.when(F.col("is_event"), F.col("items")))


def findings_from_base(base: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Bag union of every rule's findings from an audit base.

    Columns: source, line, event_id, tenant_id, class, reason, action, seq;
    seq orders findings of one class on one line as they are emitted.
    """
    malformed = base.where(~F.col("is_event")).select(
        "source", "line", "event_id", "tenant_id", F.lit(MALFORMED).alias("class"),
        F.col("error").alias("reason"), F.lit(ACTION[MALFORMED]).alias("action"), F.lit(0).alias("seq"))
    ev = base.where(F.col("is_event"))
    row = R.explode_items(ev)
    dups = duplicate_groups(ev, rules.duplicate_scope).select(*AUDIT_COLUMNS[:-1], F.lit(0).alias("seq"))
    bursts = bot_bursts(ev, rules).select(*AUDIT_COLUMNS[:-1], F.lit(1).alias("seq"))
    return malformed.unionByName(row).unionByName(dups).unionByName(bursts)


def audit_findings(parsed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every finding of the ten classes over parsed lines (see findings_from_base)."""
    return findings_from_base(audit_base(parsed, rules), rules)


def anomaly_summary(findings: DataFrame) -> DataFrame:
    """Findings per class in rank order, zeros included, then TOTAL: always 11 rows."""
    spark = findings.sparkSession
    classes = spark.createDataFrame([(i, c) for i, c in enumerate(CLASS_NAMES)], "rank int, class string")
    counts = findings.groupBy("class").agg(F.count(F.lit(1)).alias("findings"))
    per = classes.join(F.broadcast(counts), "class", "left") \
        .select("rank", "class", F.coalesce("findings", F.lit(0)).cast("bigint").alias("findings"))
    total = per.agg(F.sum("findings").cast("bigint").alias("findings")) \
        .select(F.lit(len(CLASS_NAMES)).alias("rank"), F.lit("TOTAL").alias("class"), "findings")
    return per.unionByName(total).orderBy("rank")


def class_rank(cls: Column) -> Column:
    return F.try_element_at(F.create_map(*[F.lit(x) for kv in RANK.items() for x in kv]), cls)


def anomaly_report(findings: DataFrame) -> DataFrame:
    """The findings as an ordered review table numbered from 1; null ids shown as N/A.

    The global sort is a range-partitioned sort and the numbering uses the
    sorted partitions' sizes, so no single task holds the whole table.
    """
    ordered = findings.select(
        "source", "line", "class", "event_id", "tenant_id", "action", "reason",
        class_rank(F.col("class")).alias("rank"), F.col("seq"),
    )
    keys = ["source", "line", "rank", "seq", "reason"]
    numbered = _number_sorted(ordered, keys)
    return numbered.select(
        "position", "source", "line", "class",
        F.coalesce("event_id", F.lit("N/A")).alias("event_id"),
        F.coalesce("tenant_id", F.lit("N/A")).alias("tenant_id"),
        "action", "reason",
    )


def _number_sorted(df: DataFrame, keys: list) -> DataFrame:
    """Number rows 1..n in the order of `keys` without a single-partition window.

    Sorts by range (parallel), counts rows per sorted partition (one small row
    per partition), and adds the running count of earlier partitions.
    """
    from eventlens.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    # materialised once, so both uses below see the same partitions
    sorted_df = df.sort(*keys).withColumn("_p", F.spark_partition_id()) \
        .withColumn("_i", F.monotonically_increasing_id()).checkpoint(eager=True)
    sizes = sorted_df.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"), F.min("_i").alias("_i0"))
    w = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_p", "_i0", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    out = sorted_df.join(F.broadcast(offsets), "_p")
    return out.select("*", (F.col("_off") + F.col("_i") - F.col("_i0") + 1).cast("bigint").alias("position")) \
        .drop("_p", "_i", "_i0", "_off")


def tenant_daily_findings(base: DataFrame, findings: DataFrame) -> DataFrame:
    """Findings per (tenant_id, day, class) against the object lines of that tenant and day.

    base is an audit base; a finding belongs to the tenant and day of the line it is placed on.
    Malformed lines form the group with null tenant and day, with 0 events.
    """
    lines = base.select("source", "line", "is_event", "tenant_id", F.to_date("received_at").alias("day"))
    counts = lines.where("is_event").groupBy("tenant_id", "day").agg(F.count(F.lit(1)).alias("events"))
    located = findings.select("source", "line", "class").join(
        lines.select("source", "line", "day", "tenant_id"), ["source", "line"], "left")
    per = located.groupBy("tenant_id", "day", "class").agg(F.count(F.lit(1)).alias("findings"))
    j = per.join(counts, [per.tenant_id.eqNullSafe(counts.tenant_id), per.day.eqNullSafe(counts.day)], "left") \
        .select(per.tenant_id, per.day, "class", "findings", F.coalesce(counts.events, F.lit(0)).alias("events"))
    return j.select(
        "tenant_id", "day", "class", F.col("findings").cast("bigint"), F.col("events").cast("bigint"),
        F.when(F.col("events") > 0, F.col("findings") / F.col("events")).alias("rate"),
    )


def write_audit(findings: DataFrame, dest: str, fmt: str = "json") -> dict:
    """Write findings (JSON records), the 11-row summary and the sorted report under dest."""
    paths = {k: f"{dest.rstrip('/')}/{k}" for k in ("findings", "summary", "report")}
    findings.drop("seq").write.mode("overwrite").format(fmt).save(paths["findings"])
    anomaly_summary(findings).coalesce(1).write.mode("overwrite").format(fmt).save(paths["summary"])
    anomaly_report(findings).write.mode("overwrite").format(fmt).save(paths["report"])
    return paths
