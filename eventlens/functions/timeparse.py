"""ISO-8601 text to UTC timestamps.

Accepted: a date, optionally followed by T or a space and hh:mm[:ss[.fraction]],
optionally followed by Z or a +hh:mm / +hhmm offset. No zone means UTC.
Impossible dates and anything else give null. Spark's own cast is looser
(it takes '2024' or '2024-3-1'), so it only runs behind a pattern guard.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.text import strip_ws

_FAST = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"
_FULL = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?)?(Z|[+-]\d{2}:?\d{2})?$"


def iso_to_utc(text: Column) -> Column:
    """Parse ISO-8601 text, which white space may surround, to a TIMESTAMP (an absolute instant), else null."""
    return trimmed_iso_to_utc(strip_ws(text))


def trimmed_iso_to_utc(s: Column) -> Column:
    """iso_to_utc of text that is trimmed already."""
    normalised = F.concat(
        F.regexp_extract(s, _FULL, 1),
        F.lit("T"),
        F.coalesce(F.nullif(F.regexp_extract(s, _FULL, 2), F.lit("")), F.lit("00:00")),
        F.coalesce(F.nullif(F.regexp_extract(s, _FULL, 3), F.lit("")), F.lit(":00")),
        F.coalesce(F.nullif(F.regexp_extract(s, _FULL, 4), F.lit("")), F.lit("Z")),
    )
    return (
        F.when(s.rlike(_FAST), s.try_cast("timestamp"))
        .when(s.rlike(_FULL), normalised.try_cast("timestamp"))
    )
