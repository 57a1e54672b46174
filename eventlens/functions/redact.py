"""Masking of personal data in property trees, as an Arrow-batched UDF on the executors."""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType, StringType, StructField, StructType

from eventlens.config import EMAIL_PATTERN, PHONE_PATTERN, PII_KEY_HINTS, REDACTED

# Every run of local-part characters, with the rest of the address where one follows: the
# same matches as EMAIL_PATTERN, found in one pass over texts of any length.
_LOCAL, _DOMAIN = EMAIL_PATTERN.split("@")
_EMAIL = re.compile(f"{_LOCAL}+(@{_DOMAIN})?")
_PHONE = re.compile(PHONE_PATTERN.removeprefix("(?U)"))  # Python's \d and \s know Unicode by themselves
_HINTS = dict(PII_KEY_HINTS)
_DEPTH = 5000  # Python frames for trees as deep as Spark's JSON parser allows


class _Number(str):
    """A number as it was written."""


def _mask_text(text: str) -> tuple[str, int]:
    """Every e-mail address, or else every phone number, replaced, and how many."""
    n = 0
    if "@" in text:
        def mask(m: re.Match) -> str:
            nonlocal n
            n += m[1] is not None
            return REDACTED if m[1] else m[0]
        masked = _EMAIL.sub(mask, text)
        if n:
            return masked, n
    return _PHONE.subn(REDACTED, text)


def _masked_json(value) -> tuple[str, int]:
    if isinstance(value, _Number):
        return value, 0
    if isinstance(value, str):
        text, n = _mask_text(value)
        return json.dumps(text, ensure_ascii=False), n
    if isinstance(value, list):
        parts = [_masked_json(v) for v in value]
        return "[" + ",".join(p for p, _ in parts) + "]", sum(n for _, n in parts)
    if isinstance(value, dict):
        parts = [(json.dumps(REDACTED), 1) if k in _HINTS and v is not None else _masked_json(v) for k, v in value.items()]
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{p}" for k, (p, _) in zip(value, parts)) + "}", sum(n for _, n in parts)
    return json.dumps(value), 0


def redact_json_text(text: str | None) -> tuple[str | None, int]:
    """(masked JSON text, replacements) for JSON text; (None, 0) for null input or JSON null."""
    if text is None or text == "null":
        return None, 0
    return _masked_json(json.loads(text, parse_float=_Number, parse_int=_Number))


# The return type is given as an object: parsing a type string needs a session, which
# the Python workers that import this module do not have.
_RESULT = StructType([StructField("json", StringType()), StructField("n", LongType())])


@pandas_udf(_RESULT)
def redact_json_udf(texts: pd.Series) -> pd.DataFrame:
    sys.setrecursionlimit(max(_DEPTH, sys.getrecursionlimit()))
    rows = [redact_json_text(t) for t in texts]
    return pd.DataFrame({"json": [r[0] for r in rows], "n": [r[1] for r in rows]})
