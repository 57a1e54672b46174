"""Row rules of the audit: each reads one event as it arrived.

Every rule is built from Column expressions over the `events` frame of
eventlens.operators.parse, so the same rule runs in batch jobs and in
streaming queries. `row_findings` evaluates all of them in one projection
and explodes once, instead of one scan per rule.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.config import (
    ACTION, ALIASES, ALL_ALIASES, BOT, DEFAULT_RULES, DRIFT, FUTURE, IMPOSSIBLE, MALFORMED,
    MISSING, PII, PRIVACY, REQUIRED_FIELDS, STALE, Rules,
)
from eventlens.functions import pii as P
from eventlens.functions import variant as V
from eventlens.functions.plan import memo_columns, settle
from eventlens.functions.text import strip_ws
from eventlens.operators.parse import key_string

FINDING_COLUMNS = ("source", "line", "event_id", "tenant_id", "class", "reason", "action")


def _lit_str(v) -> Column:
    return F.lit(v).cast("string")


def with_class(df: DataFrame, cls: str) -> DataFrame:
    return df.withColumn("class", F.lit(cls)).withColumn("action", F.lit(ACTION[cls]))


# ---- malformed ----------------------------------------------------------------

def malformed_findings(parsed: DataFrame) -> DataFrame:
    """One finding per non-blank line that is not a JSON object (input: parse_lines output)."""
    return parsed.where(~F.col("is_event")).select(
        "source", "line",
        _lit_str(None).alias("event_id"), _lit_str(None).alias("tenant_id"),
        F.lit(MALFORMED).alias("class"), F.col("error").alias("reason"),
        F.lit(ACTION[MALFORMED]).alias("action"),
    )


# ---- keys ---------------------------------------------------------------------

def with_keys(ev: DataFrame) -> DataFrame:
    """Adds what the rules look keys up in, so objects are taken apart once.

    `top` has the keys of each event, `inner` the values of its properties by key, null if they are no
    object, and `inner_text` is the part of the line that holds the properties.
    """
    return ev.select("*", F.json_object_keys("raw").alias("top"), V.as_map(F.col("props")).alias("inner"),
                     P.text_from_key(F.col("raw"), "properties").alias("inner_text"))


def _string(keys: Column, name: str) -> Column:
    return V.string_value(F.try_element_at(keys, F.lit(name)))


# ---- required fields ----------------------------------------------------------

def _missing_state(top: Column, f: str) -> Column:
    """'absent', 'null' or 'blank' when field f is missing and no alias key stands in; else null."""
    text = F.col("text_" + f)
    missing = F.coalesce(text == "", F.lit(True)) & ~F.arrays_overlap(top, F.array(*[F.lit(a) for a in ALIASES[f]]))
    return F.when(missing, F.when(text.isNotNull(), F.lit("blank")).when(F.array_contains(top, f), F.lit("null")).otherwise(F.lit("absent")))


def missing_states(top: Column) -> list[Column]:
    """One column for each required field, which :func:`missing_items` reads."""
    return [_missing_state(top, f).alias("_missing_" + f) for f in REQUIRED_FIELDS]


def missing_items() -> Column:
    """array<struct<field, seq, state>> of missing required fields, in check order."""
    items = [
        F.when(F.col("_missing_" + f).isNotNull(),
               F.struct(F.lit(f).alias("field"), F.lit(i).alias("seq"), F.col("_missing_" + f).alias("state")))
        for i, f in enumerate(REQUIRED_FIELDS)
    ]
    return F.array_compact(F.array(*items))


def missing_required(ev: DataFrame) -> DataFrame:
    x = settle(with_keys(ev).select("source", "line", "event_id", "tenant_id", *missing_states(F.col("top"))))
    x = x.select("source", "line", "event_id", "tenant_id", F.explode(missing_items()).alias("m"))
    return x.select(
        "source", "line", F.col("m.field").alias("field"), "event_id", "tenant_id",
        F.lit(MISSING).alias("class"), _missing_reason(F.col("m")).alias("reason"),
        F.lit(ACTION[MISSING]).alias("action"),
    )


def _missing_reason(m: Column) -> Column:
    return F.concat(F.lit("required field '"), m["field"], F.lit("' is "), m["state"],
                    F.lit(" and no alias key is present"))


# ---- schema drift -------------------------------------------------------------

def alias_keys(keys: Column) -> Column:
    """Alias names among `keys`, in alias-table order."""
    return F.array_intersect(F.array(*[F.lit(a) for a in ALL_ALIASES]), keys)


def alias_columns(top: Column, inner: Column) -> list[Column]:
    """The alias keys of both scopes, which :func:`drift_items` reads."""
    return [alias_keys(top).alias("_top_aliases"), alias_keys(F.map_keys(inner)).alias("_inner_aliases")]


def drift_items() -> Column:
    top, inner = F.col("_top_aliases"), F.col("_inner_aliases")
    items = [
        F.when(F.coalesce(F.size(top), F.lit(0)) > 0, F.struct(F.lit("top_level").alias("scope"), F.lit(0).alias("seq"), top.alias("aliases"))),
        F.when(F.coalesce(F.size(inner), F.lit(0)) > 0,
               F.struct(F.lit("properties").alias("scope"), F.lit(1).alias("seq"), inner.alias("aliases"))),
    ]
    return F.array_compact(F.array(*items))


def _drift_reason(d: Column) -> Column:
    return F.concat(F.lit("alias keys in "), d["scope"], F.lit(": "), F.array_join(d["aliases"], ", "))


def schema_drift(ev: DataFrame) -> DataFrame:
    x = settle(with_keys(ev).select("source", "line", "event_id", "tenant_id", *alias_columns(F.col("top"), F.col("inner"))))
    x = x.select("source", "line", "event_id", "tenant_id", F.explode(drift_items()).alias("d"))
    return x.select(
        "source", "line", F.col("d.scope").alias("scope"), F.col("d.aliases").alias("aliases"),
        "event_id", "tenant_id", F.lit(DRIFT).alias("class"), _drift_reason(F.col("d")).alias("reason"),
        F.lit(ACTION[DRIFT]).alias("action"),
    )


# ---- timestamps ---------------------------------------------------------------

def skew_us(ts: Column, received_at: Column) -> Column:
    """Client time minus server time in microseconds; null when either is null."""
    return F.unix_micros(ts) - F.unix_micros(received_at)


def _whole_seconds(us: Column) -> Column:
    """Whole seconds, truncated toward zero."""
    return ((us - us % F.lit(1_000_000)) / F.lit(1_000_000)).cast("bigint")


def time_class(ts: Column, received_at: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """IMPOSSIBLE_TIMESTAMPS, FUTURE_TIMESTAMPS or STALE_EVENT for the pair, else null."""
    s = skew_us(ts, received_at)
    c = F.when(s > rules.future_threshold_us, F.lit(FUTURE)) \
        .when(s > rules.skew_tolerance_us, F.lit(IMPOSSIBLE))
    if rules.stale_tolerance_us is not None:
        c = c.when(-s > rules.stale_tolerance_us, F.lit(STALE))
    return c


def _time_reason(cls: Column, ts: Column, received_at: Column, rules: Rules) -> Column:
    s = skew_us(ts, received_at)
    ahead = F.concat(F.lit("ts "), F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"),
                     F.lit(" is "), _whole_seconds(s).cast("string"), F.lit(" s ahead of received_at "),
                     F.date_format(received_at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"))
    behind = F.concat(F.lit("ts "), F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"),
                      F.lit(" is "), _whole_seconds(-s).cast("string"), F.lit(" s behind received_at "),
                      F.date_format(received_at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"))
    tol = F.when(cls == FUTURE, F.lit(f" (limit {rules.future_threshold_s:g} s)")) \
        .when(cls == IMPOSSIBLE, F.lit(f" (tolerance {rules.skew_tolerance_s:g} s)")) \
        .otherwise(F.lit(f" (tolerance {rules.stale_tolerance_s if rules.stale_tolerance_s is not None else 0:g} s)"))
    return F.concat(F.when(cls == STALE, behind).otherwise(ahead), tol)


def _time_rule(ev: DataFrame, cls: str, rules: Rules, col_name: str) -> DataFrame:
    c = time_class(F.col("ts"), F.col("received_at"), rules)
    x = settle(ev.select("source", "line", "event_id", "tenant_id", "ts", "received_at", c.alias("class"))) \
        .where(F.col("class") == cls)
    s = skew_us(F.col("ts"), F.col("received_at"))
    amount = _whole_seconds(-s if cls == STALE else s)
    return x.select(
        "source", "line", amount.alias(col_name), "event_id", "tenant_id", "class",
        _time_reason(F.col("class"), F.col("ts"), F.col("received_at"), rules).alias("reason"),
        F.lit(ACTION[cls]).alias("action"),
    )


def impossible_timestamps(ev: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return _time_rule(ev, IMPOSSIBLE, rules, "skew_s")


def future_timestamps(ev: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return _time_rule(ev, FUTURE, rules, "skew_s")


def stale_events(ev: DataFrame, tolerance_s: Optional[float] = None) -> DataFrame:
    """Events that reached the server more than tolerance_s after their client time; empty when unset."""
    if tolerance_s is None:
        schema = ev.select("source", "line", "event_id", "tenant_id").limit(0)
        return schema.select(
            "source", "line", F.lit(None).cast("bigint").alias("lateness_s"), "event_id", "tenant_id",
            F.lit(STALE).alias("class"), _lit_str(None).alias("reason"), F.lit(ACTION[STALE]).alias("action"))
    rules = Rules(stale_tolerance_s=tolerance_s, skew_tolerance_s=float("inf"), future_threshold_s=float("inf"))
    s = skew_us(F.col("ts"), F.col("received_at"))
    x = settle(ev.select("source", "line", "event_id", "tenant_id", "ts", "received_at")) \
        .where(-s > rules.stale_tolerance_us).withColumn("class", F.lit(STALE))
    return x.select(
        "source", "line", _whole_seconds(-s).alias("lateness_s"), "event_id", "tenant_id", "class",
        _time_reason(F.col("class"), F.col("ts"), F.col("received_at"), rules).alias("reason"),
        F.lit(ACTION[STALE]).alias("action"),
    )


# ---- bot signatures -----------------------------------------------------------

def _lower_trim(s: Column) -> Column:
    return F.nullif(F.lower(strip_ws(s)), F.lit(""))


def first_term(text: Column, terms: tuple[str, ...]) -> Column:
    """The first term, in list order, that text contains; null if none."""
    c = F.when(text.contains(terms[0]), F.lit(terms[0]))
    for t in terms[1:]:
        c = c.when(text.contains(t), F.lit(t))
    return c


def referrer_text(inner: Column) -> Column:
    return _lower_trim(_string(inner, "referrer"))


def agent_text(inner: Column) -> Column:
    """Top-level user_agent / userAgent (first string); if none or blank, the same pair in properties."""
    pairs = ([string(name) for name in ("user_agent", "userAgent")] for string in (key_string, lambda name: _string(inner, name)))
    return F.coalesce(*(_lower_trim(F.coalesce(*pair)) for pair in pairs))


def _bot_reason(ref_term: Column, ua_term: Column) -> Column:
    return F.concat_ws(
        "; ",
        F.when(ref_term.isNotNull(), F.concat(F.lit("referrer contains '"), ref_term, F.lit("'"))),
        F.when(ua_term.isNotNull(), F.concat(F.lit("user agent contains '"), ua_term, F.lit("'"))),
    )


def bot_signatures(ev: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    texts = with_keys(ev).select("source", "line", "event_id", "tenant_id",
                                 referrer_text(F.col("inner")).alias("_ref"), agent_text(F.col("inner")).alias("_ua"))
    r, a = first_term(F.col("_ref"), rules.bot_terms), first_term(F.col("_ua"), rules.bot_terms)
    x = settle(texts.select("source", "line", "event_id", "tenant_id", r.alias("referrer_term"), a.alias("agent_term"))) \
        .where(F.col("referrer_term").isNotNull() | F.col("agent_term").isNotNull())
    return x.select(
        "source", "line", "referrer_term", "agent_term", "event_id", "tenant_id",
        F.lit(BOT).alias("class"), _bot_reason(F.col("referrer_term"), F.col("agent_term")).alias("reason"),
        F.lit(ACTION[BOT]).alias("action"),
    )


# ---- personal data ------------------------------------------------------------

def _pii_hits() -> Column:
    return P.pii_hits(F.col("inner"), P.level_bound(F.col("inner_text")))


def _pii_kinds() -> Column:
    """The kinds of personal data in an event's properties; null if there can't be any."""
    return F.when(P.may_hold(F.col("inner_text")), P.pii_kinds(_pii_hits()))


def pii_locations(ev: DataFrame) -> DataFrame:
    hits = F.when(P.may_hold(F.col("inner_text")), _pii_hits())
    x = with_keys(ev).select("source", "line", F.explode(hits).alias("h"))
    return x.select("source", "line", F.col("h.kind").alias("kind"), F.col("h.path").alias("path"))


def _pii_reason(kinds: Column) -> Column:
    return F.concat(F.lit("personal data indicated: "), F.array_join(kinds, ", "), F.lit(" (values not shown)"))


def pii_findings(ev: DataFrame) -> DataFrame:
    x = settle(with_keys(ev).select("source", "line", "event_id", "tenant_id", _pii_kinds().alias("kinds"))) \
        .where(F.size("kinds") > 0)
    return x.select(
        "source", "line", "kinds", "event_id", "tenant_id", F.lit(PII).alias("class"),
        _pii_reason(F.col("kinds")).alias("reason"), F.lit(ACTION[PII]).alias("action"),
    )


# ---- privacy requests ---------------------------------------------------------

def is_privacy_request(type_col: Column) -> Column:
    return F.coalesce(type_col == F.lit("privacy_request"), F.lit(False))


def privacy_requests(ev: DataFrame) -> DataFrame:
    request = strip_ws(V.string_value(V.key(F.col("props"), "request")))
    x = settle(ev.select("source", "line", "event_id", "tenant_id", "type", request.alias("request"))) \
        .where(is_privacy_request(F.col("type")))
    return x.select(
        "source", "line", "request", "event_id", "tenant_id",
        F.lit(PRIVACY).alias("class"), F.lit("event type is privacy_request").alias("reason"),
        F.lit(ACTION[PRIVACY]).alias("action"),
    )


# ---- all row rules at once ----------------------------------------------------

FINDING_T = "struct<class:string,seq:int,reason:string>"


def with_row_findings(ev: DataFrame, rules: Rules = DEFAULT_RULES, keep: tuple = ()) -> DataFrame:
    """Add `items`: array<struct<class, seq, reason>> of every row-level finding of each event.

    Duplicates and bursts are not row-level and are not included. The rule
    inputs are computed in one projection and the array in the next, so each
    input is evaluated once.
    """
    base = ["source", "line", "event_id", "tenant_id", *keep]
    inputs, terms, outputs = memo_columns(("row_findings", rules), lambda: _row_finding_columns(rules))
    return with_keys(ev).select(*base, *inputs).select(*base, *_ROW_INPUTS, *terms).select(*base, *outputs)


# Rule inputs that the findings array reads as they are.
_ROW_INPUTS = ("_tclass", "_ts", "_ra", "_kinds", "_privacy")


def _row_finding_columns(rules: Rules):
    """(rule inputs, what is built from them, findings array) as Column lists; see with_row_findings."""
    top, inner = F.col("top"), F.col("inner")
    inputs = [
        *missing_states(top),
        *alias_columns(top, inner),
        time_class(F.col("ts"), F.col("received_at"), rules).alias("_tclass"),
        F.col("ts").alias("_ts"), F.col("received_at").alias("_ra"),
        referrer_text(inner).alias("_ref"),
        agent_text(inner).alias("_ua"),
        _pii_kinds().alias("_kinds"),
        is_privacy_request(F.col("type")).alias("_privacy"),
    ]

    def item(cls, seq, reason: Column) -> Column:
        c = cls if isinstance(cls, Column) else F.lit(cls)
        s = seq if isinstance(seq, Column) else F.lit(seq)
        return F.struct(c.alias("class"), s.cast("int").alias("seq"), reason.alias("reason")).cast(FINDING_T)

    tcls = F.col("_tclass")
    singles = F.array_compact(F.array(
        F.when(tcls.isNotNull(), item(tcls, 0, _time_reason(tcls, F.col("_ts"), F.col("_ra"), rules))),
        F.when(F.col("_rterm").isNotNull() | F.col("_aterm").isNotNull(),
               item(BOT, 0, _bot_reason(F.col("_rterm"), F.col("_aterm")))),
        F.when(F.size("_kinds") > 0, item(PII, 0, _pii_reason(F.col("_kinds")))),
        F.when(F.col("_privacy"), item(PRIVACY, 0, F.lit("event type is privacy_request"))),
    ))
    items = F.concat(
        F.transform("_drift", lambda d: item(DRIFT, d["seq"], _drift_reason(d))),
        F.transform("_missing", lambda m: item(MISSING, m["seq"], _missing_reason(m))),
        singles,
    )
    terms = [first_term(F.col("_ref"), rules.bot_terms).alias("_rterm"),
             first_term(F.col("_ua"), rules.bot_terms).alias("_aterm"),
             missing_items().alias("_missing"), drift_items().alias("_drift")]
    # Most lines have no finding, and their array is not put together.
    found = (F.size("_drift") > 0) | (F.size("_missing") > 0) | (F.size(singles) > 0)
    return inputs, terms, [F.when(found, items).otherwise(F.array().cast(f"array<{FINDING_T}>")).alias("items")]


def row_findings(ev: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Findings of the row rules over object lines, with a `seq` for emission order."""
    return explode_items(with_row_findings(ev, rules))


def explode_items(df: DataFrame) -> DataFrame:
    x = df.select("source", "line", "event_id", "tenant_id", F.explode("items").alias("f"))
    return x.select(
        "source", "line", "event_id", "tenant_id", F.col("f.class").alias("class"),
        F.col("f.reason").alias("reason"), _action_of(F.col("f.class")).alias("action"), F.col("f.seq").alias("seq"),
    )


def _action_of(cls: Column) -> Column:
    return F.try_element_at(F.create_map(*[F.lit(x) for kv in ACTION.items() for x in kv]), cls)
