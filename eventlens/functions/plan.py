"""Plan-shaping helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def settle(df: DataFrame) -> DataFrame:
    """Evaluate the columns of df once, as the output of a generator.

    Catalyst pushes a filter below the projections that define its columns,
    copying their expressions into the filter. For columns computed from a
    JSON parse or pattern tests that means evaluating them twice (and can make
    the generated code too large to compile). A filter cannot pass a
    generator, so select only the columns needed, settle, then filter.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


_COLUMNS: dict = {}


def memo_columns(key, build):
    """The Column list `build()` makes, built once per SparkContext and `key`.

    The envelope and rule expressions depend only on constant key names and
    the input's column names, yet building them takes thousands of calls into
    the JVM. Columns are unresolved, immutable expressions, so one list can be
    used by every DataFrame with the same input columns.
    """
    from pyspark import SparkContext

    k = (id(SparkContext._active_spark_context), key)
    cols = _COLUMNS.get(k)
    if cols is None:
        cols = _COLUMNS[k] = list(build())
    return cols
