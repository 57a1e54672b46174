"""The archived lines of JSONL landing files.

A line is identified by (source, line): the file and its 1-based physical line
number. Blank lines keep their number, so numbering has gaps after they are
dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import drop_one_trailing_cr, is_blank


def scan_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with their numbers; raw loses one trailing carriage return."""
    raw = drop_one_trailing_cr(F.col("raw"))
    return lines.where(~is_blank(F.col("raw"))).select("source", "line", raw.alias("raw"))


def blank_lines(lines: DataFrame) -> DataFrame:
    return lines.where(is_blank(F.col("raw")))


# The non-blank lines of event_lines in DuckDB SQL: a line is blank when only
# white space is left after trimming, and one trailing carriage return is removed.
NON_BLANK_LINES_SQL = """
SELECT source, line,
       CASE WHEN suffix(raw, chr(13)) THEN left(raw, length(raw) - 1) ELSE raw END AS raw
FROM event_lines
WHERE trim(raw, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
"""
