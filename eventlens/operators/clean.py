"""Cleaning path: canonicalise, enrich, correct clocks, keep first copies,
redact personal data, score bots and route lines.

Joins against the fixed tables (clock offsets) broadcast them: they hold a
few rows per tenant. Joins against tables that grow with the traffic (gateway
receipts, first copies) are left to the optimizer, which broadcasts only what
its size estimate allows and otherwise shuffles; adaptive execution splits a
hot key on the large side.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.config import DEFAULT_RULES, Rules
from eventlens.functions.plan import settle
from eventlens.functions.redact import redact_json_udf
from eventlens.operators import audit as A
from eventlens.operators import rules as R
from eventlens.operators.parse import envelope_from_parsed, parse_lines
from eventlens.sources.staging import stage_table
from eventlens.sources.versions import publish

CANON = ("event_id", "tenant_id", "anonymous_id", "user_id", "type", "ts", "received_at")


def canonicalise(parsed: DataFrame, every_line: bool = False) -> DataFrame:
    """Object lines with canonical fields; keeps raw, bytes and the canonical properties (props).

    With every_line the other lines stay too, with null fields, and is_event tells them apart.
    """
    ev = envelope_from_parsed(parsed, every_line)
    return ev.select(
        "source", "line", "raw", "bytes", *(["is_event"] if every_line else []),
        *[F.col("c_" + f).alias(f) for f in CANON],
        F.col("c_props").alias("props"), "path", "referrer", "user_agent", "renamed",
    )


# ---- enrichment ------------------------------------------------------------------

def enrich_trusted(events: DataFrame, receipts: DataFrame) -> DataFrame:
    """Fill null tenant_id and received_at from receipts matching (source, line); never overwrite.

    A field is filled only when the matching receipts agree on one value.
    Adds `filled`, the names of the filled fields in the order tenant_id, received_at.
    """
    per_line = receipts.groupBy("source", "line").agg(
        F.count_distinct("tenant_id").alias("_nt"), F.min("tenant_id").alias("_rt"),
        F.count_distinct("received_at").alias("_nr"), F.min("received_at").alias("_rr"),
    )
    j = events.join(per_line, ["source", "line"], "left")
    fill_t = F.col("tenant_id").isNull() & (F.col("_nt") == 1)
    fill_r = F.col("received_at").isNull() & (F.col("_nr") == 1)
    filled = F.array_compact(F.array(F.when(fill_t, F.lit("tenant_id")), F.when(fill_r, F.lit("received_at"))))
    # `filled` reads the fields before they are replaced
    return j.withColumn("filled", filled) \
        .withColumn("tenant_id", F.when(fill_t, F.col("_rt")).otherwise(F.col("tenant_id"))) \
        .withColumn("received_at", F.when(fill_r, F.col("_rr")).otherwise(F.col("received_at"))) \
        .drop("_nt", "_rt", "_nr", "_rr")


# ---- clock correction --------------------------------------------------------------

def offset_segments(offsets: DataFrame) -> DataFrame:
    """Approved offsets as non-overlapping segments per tenant, each with its winning offset.

    Where approvals overlap, the one with the latest valid_from, then the
    largest offset_id, applies. Cutting every tenant's time line at all
    valid_from and valid_to values gives segments inside which the winner is
    fixed, so an event matches at most one segment and needs no
    de-duplication after the join. Built from the small offsets table only.
    """
    cuts = offsets.select("tenant_id", F.col("valid_from").alias("cut")) \
        .unionByName(offsets.where(F.col("valid_to").isNotNull()).select("tenant_id", F.col("valid_to").alias("cut"))) \
        .distinct()
    from pyspark.sql import Window
    w = Window.partitionBy("tenant_id").orderBy("cut")
    segs = cuts.select("tenant_id", F.col("cut").alias("seg_from"), F.lead("cut").over(w).alias("seg_to"))
    cover = segs.alias("s").join(
        offsets.alias("o"),
        (F.col("s.tenant_id") == F.col("o.tenant_id"))
        & (F.col("o.valid_from") <= F.col("s.seg_from"))
        & (F.col("o.valid_to").isNull() | (F.col("s.seg_from") < F.col("o.valid_to"))),
    )
    best = cover.groupBy(F.col("s.tenant_id").alias("tenant_id"), "s.seg_from", "s.seg_to").agg(
        F.max_by(F.col("o.offset_us"), F.struct(F.col("o.valid_from"), F.col("o.offset_id"))).alias("offset_us"))
    return best.select("tenant_id", "seg_from", "seg_to", "offset_us")


def skew_status(ts_corrected: Column, received_at: Column, rules: Rules = DEFAULT_RULES) -> Column:
    s = F.unix_micros(ts_corrected) - F.unix_micros(received_at)
    return F.when(s.isNull(), F.lit("unknown")) \
        .when(s <= rules.skew_tolerance_us, F.lit("ok")) \
        .when(s <= rules.future_threshold_us, F.lit("impossible")) \
        .otherwise(F.lit("future"))


def correct_clock(events: DataFrame, offsets: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Subtract the approved offset valid at received_at for the tenant; keep ts; add ts_corrected,
    offset_us and skew_status ('ok', 'impossible', 'future' or 'unknown')."""
    segs = F.broadcast(offset_segments(offsets)).alias("g")
    e = events.alias("e")
    j = e.join(
        segs,
        (F.col("e.tenant_id") == F.col("g.tenant_id"))
        & (F.col("g.seg_from") <= F.col("e.received_at"))
        & (F.col("g.seg_to").isNull() | (F.col("e.received_at") < F.col("g.seg_to"))),
        "left",
    ).select("e.*", F.col("g.offset_us").alias("offset_us"))
    corrected = F.when(F.col("offset_us").isNull(), F.col("ts")) \
        .otherwise(F.timestamp_micros(F.unix_micros("ts") - F.col("offset_us")))
    return j.withColumn("ts_corrected", corrected) \
        .withColumn("skew_status", skew_status(F.col("ts_corrected"), F.col("received_at"), rules))


# ---- first copies ----------------------------------------------------------------------

def keep_first(events: DataFrame) -> DataFrame:
    """Mark later copies of (tenant_id, event_id); a null tenant is its own group, null ids never copy.

    Adds is_copy, first_source, first_line. The first copy per key is an
    aggregate (combined map-side), joined back on the key with null-safe equality.
    """
    keyed = settle(events.select("source", "line", "tenant_id", "event_id")).where(F.col("event_id").isNotNull())
    firsts = keyed.groupBy("tenant_id", "event_id").agg(F.min(A.location()).alias("_first"))
    e = events.alias("e")
    f = firsts.alias("f")
    j = e.join(f, F.col("e.tenant_id").eqNullSafe(F.col("f.tenant_id")) & (F.col("e.event_id") == F.col("f.event_id")), "left") \
        .select("e.*", F.col("f._first").alias("_first"))
    own = A.location()
    first = F.coalesce(F.col("_first"), own)
    return j.withColumn("is_copy", F.coalesce(first != own, F.lit(False))) \
        .withColumn("first_source", first["source"]).withColumn("first_line", first["line"]).drop("_first")


# ---- redaction -------------------------------------------------------------------------

def redact_properties(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add properties_redacted (JSON text, null when properties are absent or null) and n_redacted.

    Values under key hints are replaced by '[REDACTED]' at any depth; other
    strings have each e-mail (else each phone) match replaced. Redacting twice
    changes nothing more.
    """
    return _redact_text(events.withColumn("_text", F.to_json("props"))).drop("_text")


def _redact_text(events: DataFrame) -> DataFrame:
    """redact_properties for events that hold their properties as JSON text in `_text`."""
    r = redact_json_udf(F.col("_text"))
    return events.select("*", r.alias("_r")).select(
        *events.columns, F.col("_r.json").alias("properties_redacted"), F.coalesce("_r.n", F.lit(0)).cast("bigint").alias("n_redacted"))


# ---- bot score -------------------------------------------------------------------------

def bot_score(events: DataFrame, w_signature: float = 1.0, w_burst: float = 3.0, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per visitor (tenant_id, anonymous_id): events, signature hits, burst flag and weighted score."""
    sig = R.with_keys(events).select(
        "source", "line", "tenant_id", "anonymous_id",
        R.referrer_text(F.col("inner")).alias("_ref"), R.agent_text(F.col("inner")).alias("_ua"))
    sig = sig.select(
        "tenant_id", "anonymous_id",
        (R.first_term(F.col("_ref"), rules.bot_terms).isNotNull()
         | R.first_term(F.col("_ua"), rules.bot_terms).isNotNull()).alias("_sig"))
    per = settle(sig).where(F.col("anonymous_id").isNotNull()).groupBy("tenant_id", "anonymous_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("_sig").alias("signature_events"))
    bursts = A.bot_bursts(events, rules).select("tenant_id", "anonymous_id", F.lit(True).alias("_burst"))
    j = per.join(bursts, [per.tenant_id.eqNullSafe(bursts.tenant_id), per.anonymous_id == bursts.anonymous_id], "left") \
        .select(per.tenant_id, per.anonymous_id, "events", "signature_events", F.coalesce("_burst", F.lit(False)).alias("burst"))
    score = F.lit(float(w_signature)) * F.col("signature_events") + F.when(F.col("burst"), F.lit(float(w_burst))).otherwise(F.lit(0.0))
    return j.select("tenant_id", "anonymous_id", F.col("events").cast("bigint"),
                    F.col("signature_events").cast("bigint"), "burst", score.cast("double").alias("score"))


# ---- routing ---------------------------------------------------------------------------

def _required_null(c: Column = None) -> Column:
    return F.col("event_id").isNull() | F.col("type").isNull() | F.col("received_at").isNull() | F.col("tenant_id").isNull()


def _later_copy_among(df: DataFrame, remaining: Column) -> DataFrame:
    """Adds _later: the row is a later copy among the rows where `remaining` holds."""
    keyed = df.where(remaining & F.col("event_id").isNotNull())
    firsts = keyed.groupBy("tenant_id", "event_id").agg(F.min(A.location()).alias("_first"))
    d = df.alias("d")
    f = firsts.alias("f")
    j = d.join(f, F.col("d.tenant_id").eqNullSafe(F.col("f.tenant_id")) & (F.col("d.event_id") == F.col("f.event_id")), "left") \
        .select("d.*", F.col("f._first").alias("_first"))
    return j.withColumn("_later", remaining & F.coalesce(F.col("_first") != A.location(), F.lit(False))).drop("_first")


def route_events(parsed: DataFrame, stale_tolerance_s: Optional[float] = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One route per non-blank line from its canonical fields (no enrichment, no clock correction).

    First match wins: not an object 'quarantine'; privacy request 'privacy';
    required field null or client time more than the tolerance ahead
    'rejected'; later copy among the rest 'quarantine'; stale 'review'; else 'accepted'.
    Output: source, line, tenant_id, event_id, route, reason plus the canonical fields.
    """
    return route_canonical(canonicalise(parsed, every_line=True), stale_tolerance_s, rules)


def route_canonical(ev: DataFrame, stale_tolerance_s: Optional[float] = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """route_events for lines that canonicalise or canonical_lines has read; path is in the output if it is among theirs."""
    path = [c for c in ev.columns if c == "path"]
    skew = F.unix_micros("ts") - F.unix_micros("received_at")
    allrows = stage_table(ev.select(
        "source", "line", *CANON, *path, "is_event",
        F.coalesce(skew > rules.skew_tolerance_us, F.lit(False)).alias("_ahead"),
        (-skew).alias("_late_us"),
    ), "route_unrouted")
    privacy = R.is_privacy_request(F.col("type"))
    rejected = _required_null() | F.col("_ahead")
    remaining = F.col("is_event") & ~privacy & ~rejected
    marked = _later_copy_among(allrows, remaining)
    stale = F.lit(False) if stale_tolerance_s is None else \
        F.coalesce(F.col("_late_us") > int(round(stale_tolerance_s * 1_000_000)), F.lit(False))
    route = F.when(~F.col("is_event"), F.lit("quarantine")) \
        .when(privacy, F.lit("privacy")).when(rejected, F.lit("rejected")) \
        .when(F.col("_later"), F.lit("quarantine")).when(stale, F.lit("review")).otherwise(F.lit("accepted"))
    reason = F.when(~F.col("is_event"), F.lit("not a JSON object")) \
        .when(privacy, F.lit("privacy request")) \
        .when(_required_null(), F.lit("required field missing")) \
        .when(F.col("_ahead"), F.lit("client time ahead of server time")) \
        .when(F.col("_later"), F.lit("later copy of an event")) \
        .when(stale, F.lit("stale event")).otherwise(F.lit("passed all checks"))
    return marked.select("source", "line", "tenant_id", "event_id", route.alias("route"), reason.alias("reason"),
                         "anonymous_id", "user_id", "type", "ts", "received_at", *path)


def clean_rows(parsed: DataFrame, receipts: DataFrame, offsets: DataFrame,
               copy_rule: bool = True, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The nightly cleaning result: one row per non-blank line, routed after enrichment and clock correction.

    Columns: source, line, route, reason, event_id, tenant_id, anonymous_id,
    user_id, type, ts (corrected), received_at, properties_redacted, raw.
    With copy_rule=False later copies are not quarantined (streams and retries).
    """
    return clean_canonical(canonical_lines(parsed), receipts, offsets, copy_rule, rules)


def canonical_lines(parsed: DataFrame) -> DataFrame:
    """What clean_canonical reads of every non-blank line; can be stored, as properties are JSON text (`_text`)."""
    ev = canonicalise(parsed, every_line=True)
    return ev.select("source", "line", "raw", "bytes", "is_event", *CANON, F.to_json("props").alias("_text"))


def clean_canonical(ev: DataFrame, receipts: DataFrame, offsets: DataFrame,
                    copy_rule: bool = True, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """clean_rows for lines that canonical_lines has read; raw and properties are in the output if they are among theirs.

    Properties are masked last, so only the rows and columns that a job uses are masked.
    """
    content = [c for c in ("_text", "raw") if c in ev.columns]
    ev = enrich_trusted(ev, receipts)
    ev = correct_clock(ev, offsets, rules)
    # A receipt fills the fields of events only: a line that is no event keeps none.
    allrows = settle(ev.select(
        "source", "line", *[F.when(F.col("is_event"), F.col(c)).alias(c) for c in CANON if c != "ts"],
        F.col("ts_corrected").alias("ts"), "skew_status", *content, "is_event"))
    privacy = R.is_privacy_request(F.col("type"))
    ahead = F.col("skew_status").isin("impossible", "future")
    rejected = _required_null() | ahead
    remaining = F.col("is_event") & ~privacy & ~rejected
    if copy_rule:
        # The copy rule reads the rows twice (first copies, then the join back);
        # staging them once keeps the parse, redaction and joins from running twice.
        marked = _later_copy_among(stage_table(allrows, "clean_unrouted"), remaining)
    else:
        marked = allrows.withColumn("_later", F.lit(False))
    route = F.when(~F.col("is_event"), F.lit("quarantine")) \
        .when(privacy, F.lit("privacy")).when(rejected, F.lit("rejected")) \
        .when(F.col("_later"), F.lit("quarantine")).otherwise(F.lit("accepted"))
    reason = F.when(~F.col("is_event"), F.lit("not a JSON object")) \
        .when(privacy, F.lit("privacy request")) \
        .when(_required_null(), F.lit("required field missing after enrichment")) \
        .when(ahead, F.concat(F.lit("client time "), F.col("skew_status"), F.lit(" after clock correction"))) \
        .when(F.col("_later"), F.lit("later copy of an event")).otherwise(F.lit("passed all checks"))
    routed = marked.select(
        "source", "line", route.alias("route"), reason.alias("reason"),
        "event_id", "tenant_id", "anonymous_id", "user_id", "type", "ts", "received_at", *content)
    if not content:
        return routed
    return _redact_text(routed).select(*(c for c in routed.columns if c not in ("_text", "raw")), "properties_redacted", "raw")


CLEAN_COLUMNS = ("source", "line", "route", "event_id", "tenant_id", "anonymous_id", "user_id", "type",
                 "ts", "received_at", "properties_redacted")


def write_routes(cleaned: DataFrame, root: str) -> int:
    """Publish the cleaned rows as the next version of `routes` and `dead_letters` under `root`.

    routes is partitioned by route and keeps raw text only for quarantined lines; rejected and
    quarantined lines are also dead letters, with their raw text. Both tables switch at once,
    so readers never see a half-written run (see read_published).
    """
    routes = cleaned.select(*CLEAN_COLUMNS, "reason", F.when(F.col("route") == "quarantine", F.col("raw")).alias("raw"))
    letters = cleaned.where(F.col("route").isin("rejected", "quarantine")).select("source", "line", "raw", F.col("reason").alias("error"), "route")
    return publish(cleaned.sparkSession, root, {"routes": routes, "dead_letters": letters}, {"routes": ["route"]})
