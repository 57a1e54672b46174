"""Helpers over VARIANT values parsed from JSON text.

They keep the distinctions the audit rules need: an absent key (SQL NULL)
is not a JSON null (a VARIANT null), and a number is not a string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.text import strip_ws

# The key of an object appended after the line inside a JSON array; a line is one complete JSON
# value exactly when the array parses to two elements, the second having this key.
_END_KEY = "eventlens-end-of-line"

OBJECT_MAP = "map<string,variant>"
ARRAY_OF = "array<variant>"


def parse_strict(raw: Column) -> Column:
    """Wrapped parse of raw; use with :func:`strict_value` and :func:`strict_ok`.

    Spark's JSON parser stops after the first value and ignores trailing text;
    wrapping the line with an end marker makes trailing text, truncation and a
    byte-order mark fail the parse, as RFC 8259 requires.
    """
    return F.try_parse_json(F.concat(F.lit("["), raw, F.lit(',{"' + _END_KEY + '":0}]')))


def strict_ok(wrapped: Column) -> Column:
    return (
        wrapped.isNotNull()
        & F.variant_get(wrapped, f"$[1]['{_END_KEY}']", "variant").isNotNull()
        & F.variant_get(wrapped, "$[2]", "variant").isNull()
    )


def strict_value(wrapped: Column) -> Column:
    return F.variant_get(wrapped, "$[0]", "variant")


def key(v: Column, name: str) -> Column:
    """The VARIANT under an exact object key; SQL NULL when absent (JSON null stays a VARIANT null)."""
    return F.variant_get(v, f"$.{name}", "variant")


def as_map(v: Column) -> Column:
    """Object as map<string, variant>, else null."""
    return v.try_cast(OBJECT_MAP)


def as_array(v: Column) -> Column:
    return v.try_cast(ARRAY_OF)


def is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == F.lit("STRING"), F.lit(False))


def string_value(v: Column) -> Column:
    """The JSON string, or null for absent, null and non-string values."""
    return F.when(is_string(v), v.try_cast("string"))


def trimmed_id(v: Column) -> Column:
    """Identifier: a JSON string trimmed of white space; null when absent, non-string or blank."""
    return F.nullif(trimmed_text(v), F.lit(""))


def trimmed_text(v: Column) -> Column:
    """The JSON string trimmed of white space; null for absent, null and non-string values."""
    return strip_ws(string_value(v))


def usable(v: Column, text: Column) -> Column:
    """Usable: the key exists, the value is not null and its trimmed text, if it is a string, is not empty."""
    return v.isNotNull() & ~F.coalesce(F.is_variant_null(v), F.lit(False)) & F.coalesce(text != F.lit(""), F.lit(True))


def json_kind(v: Column) -> Column:
    """'object', 'array', 'string', 'number', 'boolean' or 'null'; SQL NULL when v is."""
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(as_map(v).isNotNull(), F.lit("object"))
        .when(as_array(v).isNotNull(), F.lit("array"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )
