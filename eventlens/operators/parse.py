"""Parse lines into events and project their envelope.

parse_lines parses every non-blank line once. The parse sits inside a
generator so that later filters on parsed fields cannot be pushed below it,
which would make Spark parse the same text again for each pushed predicate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventlens.config import ALIASES
from eventlens.functions import variant as V
from eventlens.functions.plan import memo_columns
from eventlens.functions.text import strip_ws, utf8_bytes
from eventlens.functions.timeparse import trimmed_iso_to_utc
from eventlens.sources.lines import scan_lines

ID_FIELDS = ("event_id", "tenant_id", "anonymous_id", "user_id", "type")
TIME_FIELDS = ("ts", "received_at")


def parse_lines(lines: DataFrame, already_scanned: bool = False) -> DataFrame:
    """Non-blank lines with their JSON value.

    Output: source, line, raw, bytes, doc (VARIANT; null when invalid), kind,
    is_event, error.
    """
    scanned = lines if already_scanned else scan_lines(lines)
    wrapped = scanned.select(
        "source", "line", "raw",
        F.inline(F.array(F.struct(V.parse_strict(F.col("raw")).alias("wrapped")))),
    )
    valued = wrapped.select(
        "source", "line", "raw",
        F.when(V.strict_ok(F.col("wrapped")), V.strict_value(F.col("wrapped"))).alias("doc"),
    )
    # The first character of a valid text tells its kind.
    first = F.left(F.ltrim(F.col("raw"), F.lit(" \t\n\r")), F.lit(1))
    kind = (
        F.when(F.col("doc").isNull(), F.lit("invalid")).when(first == "{", F.lit("object"))
        .when(first == "[", F.lit("array")).when(first == '"', F.lit("string"))
        .when(first.isin("t", "f"), F.lit("boolean")).when(first == "n", F.lit("null")).otherwise(F.lit("number"))
    )
    out = valued.select(
        "source", "line", "raw", utf8_bytes(F.col("raw")).alias("bytes"), "doc",
        kind.alias("kind"),
    )
    return out.select(
        "*",
        (F.col("kind") == "object").alias("is_event"),
        F.when(F.col("kind") == "invalid", F.lit("invalid JSON: not exactly one RFC 8259 value"))
        .when(F.col("kind") != "object",
              F.concat(F.lit("top-level JSON value is "), F.col("kind"), F.lit(", not an object")))
        .alias("error"),
    )


def parse_events(lines: DataFrame) -> DataFrame:
    """One row per non-blank line: its JSON kind, key count and parse error."""
    parsed = parse_lines(lines)
    n_keys = F.when(F.col("is_event"), F.size(F.map_keys(V.as_map(F.col("doc"))))).cast("int")
    return parsed.select("source", "line", "kind", "is_event", n_keys.alias("n_keys"), "error")


# The keys of an event that are read as text: every name of each field except its properties, which hold more than text.
TEXT_KEYS = tuple(key for f in (*ID_FIELDS, *TIME_FIELDS, "user_agent") for key in (f, *ALIASES[f]))

# What the JSON text of a number, boolean, array or object looks like. A string can look like it too.
_NO_STRING = r"^(?:[\[{]|-?\d[\d.eE+-]*$|true$|false$)"


def _read_texts() -> Column:
    """The values under TEXT_KEYS from one pass over the line: strings as they are, others as JSON text, null if absent or null.

    The result's fields are numbered, as some keys differ only in case.
    """
    keys = StructType([StructField(key, StringType()) for key in TEXT_KEYS])
    numbered = StructType([StructField(f"k{i}", StringType()) for i in range(len(TEXT_KEYS))])
    return F.from_json(F.when(F.col("is_event"), F.col("raw")), keys).cast(numbered)


def key_text(key: str) -> Column:
    """The trimmed text under one of TEXT_KEYS; a field is usable under a key if this is neither null nor empty."""
    text = F.col("texts")[f"k{TEXT_KEYS.index(key)}"]
    # Most texts begin and end with a visible ASCII character, which is sooner seen than trimmed.
    trimmed = text.between("!", "\x7f") & F.substring(text, -1, 1).between("!", "\x7f")
    return F.when(trimmed, text).otherwise(strip_ws(text))


def key_string(key: str, text: Column | None = None) -> Column:
    """The trimmed string under one of TEXT_KEYS, null for other values. `text` is its key_text, where a column holds it."""
    text = key_text(key) if text is None else text
    return F.when(text.rlike(_NO_STRING), V.trimmed_text(V.key(F.col("doc"), key))).otherwise(text)


def _first_usable(field: str, text: Column, own: Column, read) -> Column:
    """`own` if `text`, the field's own text, is usable; else read(alias) for the first alias that is."""
    chosen = F.when(text != "", own)
    for alias in ALIASES[field]:
        chosen = chosen.when(key_text(alias) != "", read(alias))
    return chosen


def _usable_name(value, field: str) -> Column:
    """The first name of a field whose value(name), a VARIANT, is usable, else null."""
    names = [(name, value(name)) for name in (field, *ALIASES[field])]
    return F.coalesce(*[F.when(V.usable(v, V.trimmed_text(v)), F.lit(name)) for name, v in names])


def _alias_used(field: str) -> Column:
    """The alias that stands in for a field, null when its own name was used or none."""
    return F.nullif(F.col("_n_" + field), F.lit(field))


def envelope_from_parsed(parsed: DataFrame, every_line: bool = False) -> DataFrame:
    """Object lines with their envelope read two ways.

    Exact-key columns (event_id, tenant_id, anonymous_id, user_id, type, ts,
    received_at, props) read only the canonical key, as the audit rules do.
    Canonical columns (c_event_id, ..., c_props, path, referrer, user_agent,
    renamed) take the first usable value among the key and its aliases, as the
    cleaning path does. Other columns: source, line, raw, bytes, doc, is_event, error.

    With every_line the other lines stay too, with an empty envelope, so a job that
    reports on both kinds parses each line once.

    `texts` holds the line's texts by key; key_text and key_string read it. text_event_id and so on
    are the trimmed texts under each field's own name.

    The envelope is computed in stages (texts, then the fields, then times and what stands in the
    properties) so each expression reads finished columns; Catalyst prunes every stage to the
    columns a query uses. Settle the columns needed before filtering on them, or the filter
    works them out a second time.
    """
    ev = parsed if every_line else parsed.where(F.col("is_event"))
    ev = ev.select("source", "line", "raw", "bytes", "doc", "is_event", "error")
    for stage in _envelope_stages():
        ev = ev.select(*stage)
    return ev


def _envelope_stages() -> list:
    """The column lists of the envelope's projections, built once per SparkContext."""
    return memo_columns("envelope", _build_envelope_stages)


def _build_envelope_stages():
    fields = ID_FIELDS + TIME_FIELDS
    base = ["source", "line", "raw", "bytes", "doc", "is_event", "error"]
    stages = [[*base, _read_texts().alias("texts")]]
    base.append("texts")
    # the text under each field's own name, trimmed once
    own = {f: F.col("text_" + f) for f in fields}
    stages.append([*base, *[key_text(f).alias("text_" + f) for f in fields]])
    base += ["text_" + f for f in fields]
    # identifiers and time texts, exact and canonical, and the name under which each field is usable.
    # No other JSON value looks like a time, so times need no check for strings.
    ids, times = [], []
    for f in ID_FIELDS:
        exact = key_string(f, own[f])
        ids += [F.nullif(exact, F.lit("")).alias(f), _first_usable(f, own[f], exact, key_string).alias("c_" + f)]
    for f in TIME_FIELDS:
        times += [own[f].alias("_t_" + f), _first_usable(f, own[f], own[f], key_text).alias("_t_c_" + f)]
    names = ["_n_" + f for f in fields + ("properties",)]
    in_event = lambda name: V.key(F.col("doc"), name)
    stages.append([*base, *ids, *times, in_event("properties").alias("props"),
                   *[_first_usable(f, own[f], F.lit(f), F.lit).alias("_n_" + f) for f in fields],
                   _usable_name(in_event, "properties").alias("_n_properties")])
    base += [*(p + f for f in ID_FIELDS for p in ("", "c_")), "props"]
    c_props = F.when(F.col("_n_properties") == "properties", F.col("props"))
    for alias in ALIASES["properties"]:
        c_props = c_props.when(F.col("_n_properties") == alias, in_event(alias))
    stages.append([*base, *names, *[trimmed_iso_to_utc(F.col("_t_" + p + f)).alias(p + f) for f in TIME_FIELDS for p in ("", "c_")],
                   c_props.alias("c_props")])
    base += [*(p + f for f in TIME_FIELDS for p in ("", "c_")), "c_props"]
    # the keys inside the canonical properties
    stages.append([*base, *names, V.as_map(F.col("c_props")).alias("_inner")])
    inside = lambda name: F.try_element_at("_inner", F.lit(name))
    stages.append([*base, *names, "_inner", *[_usable_name(inside, f).alias("_n_" + f) for f in ("path", "referrer")]])
    # user agent: first non-blank string among top-level user_agent, userAgent, ua, then the same in properties
    agents = [(n, F.nullif(text(n), F.lit(""))) for text in (key_string, lambda n: V.trimmed_text(inside(n)))
              for n in ("user_agent",) + ALIASES["user_agent"]]
    agent_name = F.coalesce(*[F.when(text.isNotNull(), F.lit(n)) for n, text in agents])
    renamed = [_alias_used(f) for f in (*fields, "properties", "path", "referrer")]
    stages.append([
        *base, *[V.trimmed_text(F.try_element_at("_inner", F.col("_n_" + f))).alias(f) for f in ("path", "referrer")],
        F.coalesce(*[text for _, text in agents]).alias("user_agent"),
        F.array_compact(F.array(*renamed, F.nullif(agent_name, F.lit("user_agent")))).alias("renamed"),
    ])
    return stages


def events(lines: DataFrame) -> DataFrame:
    """Object lines of raw lines with their envelope (see envelope_from_parsed)."""
    return envelope_from_parsed(parse_lines(lines))


def typed_events(lines: DataFrame) -> DataFrame:
    """Envelope of each object line from the exact canonical keys."""
    ev = events(lines)
    return ev.select(
        "source", "line", *ID_FIELDS, *TIME_FIELDS,
        V.json_kind(F.col("props")).alias("props_kind"), "bytes",
    )


def canonical_events(lines: DataFrame) -> DataFrame:
    """Envelope of each object line read through its aliases."""
    ev = events(lines)
    return ev.select(
        "source", "line",
        *[F.col("c_" + f).alias(f) for f in ("event_id", "tenant_id", "anonymous_id", "user_id", "type", "ts", "received_at")],
        "path", "referrer", "user_agent", "renamed",
    )
