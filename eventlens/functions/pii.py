"""Personal-data detection inside property trees of any depth.

The walk is a breadth-first loop written as one `aggregate` expression: the
accumulator holds the hits so far and the frontier of (path, key, value)
nodes still to visit; each step visits one level. The loop runs once per
nesting level that exists (bounded by the brackets in the line), so deep
payloads are walked to the end and flat ones cost one or two steps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.config import EMAIL_SEARCH, PHONE_SEARCH, PII_KEY_HINTS
from eventlens.functions import variant as V

NODE_T = "struct<path:string,key:string,v:variant>"
HIT_T = "struct<kind:string,path:string>"
STATE_T = f"struct<hits:array<{HIT_T}>,nodes:array<{NODE_T}>>"

# Nesting deeper than this is rejected by Spark's JSON parser, so the walk never needs more steps.
MAX_JSON_DEPTH = 1000


def hint_map() -> Column:
    return F.create_map(*[F.lit(x) for kv in PII_KEY_HINTS for x in kv])


def _hint_kind(name: Column) -> Column:
    return F.try_element_at(hint_map(), name)


def _node(path: Column, key: Column, v: Column) -> Column:
    return F.struct(path.alias("path"), key.alias("key"), v.alias("v"))


def _children(n: Column) -> Column:
    m = V.as_map(n["v"])
    a = V.as_array(n["v"])
    return (
        F.when(m.isNotNull(), F.transform(
            F.map_entries(m),
            lambda e: _node(F.concat(n["path"], F.lit("."), e["key"]), e["key"], e["value"])))
        .when(a.isNotNull(), F.transform(
            a,
            lambda x, i: _node(F.concat(n["path"], F.lit("["), i.cast("string"), F.lit("]")),
                               F.lit(None).cast("string"), x)))
        .otherwise(F.array().cast(f"array<{NODE_T}>"))
    ).cast(f"array<{NODE_T}>")


def _hit(kind: Column, path: Column) -> Column:
    return F.struct(kind.alias("kind"), path.alias("path"))


def _node_hits(n: Column) -> Column:
    """Hits of one node: its key, and its value when the value is a string."""
    key_kind = _hint_kind(n["key"])
    s = V.string_value(n["v"])
    last = F.substring_index(n["path"], ".", -1)
    last_kind = _hint_kind(last)
    has_email = F.coalesce(s.contains("@") & s.rlike(EMAIL_SEARCH), F.lit(False))
    has_phone = F.coalesce(s.rlike(PHONE_SEARCH), F.lit(False))
    email_hit = F.when(has_email & ~F.coalesce(last_kind == "email", F.lit(False)),
                       _hit(F.lit("email"), n["path"]))
    phone_hit = F.when(~has_email & has_phone & ~F.coalesce(last_kind == "phone", F.lit(False)),
                       _hit(F.lit("phone"), n["path"]))
    key_hit = F.when(key_kind.isNotNull(), _hit(key_kind, n["path"]))
    return F.array_compact(F.array(key_hit, email_hit, phone_hit)).cast(f"array<{HIT_T}>")


def text_from_key(text: Column, name: str) -> Column:
    """The JSON object in `text` from where the key `name` first stands; all of it if it has escapes, which can hide the key."""
    at = F.when(text.contains("\\"), 1).otherwise(F.greatest(F.instr(text, f'"{name}"'), F.lit(1)))
    return text.substr(at, F.length(text))


def may_hold(text: Column) -> Column:
    """Whether the JSON in `text` can hold a hit at all: false only if no key or string in it can give one.

    Keys and strings stand in the text as they are unless it has escapes, so a few searches of the
    text spare most lines the walk.
    """
    found = text.contains("@") | text.contains("\\")
    for name, _ in PII_KEY_HINTS:
        found = found | text.contains(f'"{name}"')
    return found | text.rlike(PHONE_SEARCH)


def level_bound(text: Column) -> Column:
    """An upper bound on the nesting depth of the JSON in `text`: its bracket count plus one."""
    brackets = F.length(text) - F.length(F.translate(text, "{[", ""))
    return F.least(brackets + 1, F.lit(MAX_JSON_DEPTH))


def pii_hits(props_map: Column, depth_bound: Column, root: str = "properties") -> Column:
    """Array of (kind, path) hits in an object given as map<string, variant>; null map gives null."""
    start = F.transform(
        F.map_entries(props_map),
        lambda e: _node(F.concat(F.lit(root + "."), e["key"]), e["key"], e["value"]),
    ).cast(f"array<{NODE_T}>")
    init = F.struct(F.array().cast(f"array<{HIT_T}>").alias("hits"), start.alias("nodes")).cast(STATE_T)

    def step(acc: Column, _i: Column) -> Column:
        nodes = acc["nodes"]
        nxt = F.struct(
            F.concat(acc["hits"], F.flatten(F.transform(nodes, _node_hits))).alias("hits"),
            F.flatten(F.transform(nodes, _children)).alias("nodes"),
        ).cast(STATE_T)
        return F.when(F.size(nodes) == 0, acc).otherwise(nxt)

    steps = F.sequence(F.lit(1), F.greatest(depth_bound, F.lit(1)))
    return F.when(props_map.isNotNull(), F.aggregate(steps, init, step)["hits"])


def pii_kinds(hits: Column) -> Column:
    return F.array_sort(F.array_distinct(F.transform(hits, lambda h: h["kind"])))
