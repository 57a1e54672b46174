"""String helpers that stay inside Spark's JVM expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.config import WHITESPACE


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (the characters Python's str.strip removes)."""
    return F.btrim(c, F.lit(WHITESPACE))


def blank_to_null(c: Column) -> Column:
    """Trimmed string, or null when nothing is left."""
    return F.nullif(strip_ws(c), F.lit(""))


def is_blank(c: Column) -> Column:
    return F.ltrim(c, F.lit(WHITESPACE)) == F.lit("")


def drop_one_trailing_cr(c: Column) -> Column:
    """The line text without one trailing carriage return."""
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.char_length(c) - 1)).otherwise(c)


def utf8_bytes(c: Column) -> Column:
    return F.octet_length(c).cast("bigint")
