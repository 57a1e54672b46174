"""Secrets in texts: labelled and well-known forms, and weak ones that belong to a multipart credential.

A credential often has several parts: who (an access key or a login), the secret itself
and where it is used (an address). The parts have weak forms that mean nothing alone, such as
a bare random string. A weak form is reported only if the parts that complete it
stand near it in the same text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.sources.staging import stage_table

WHO, SECRET, WHERE = "who", "secret", "where"

# Every kind: pattern, the part of a credential that it is, and whether it counts alone. Where
# kinds start together, the order here holds.
KINDS = {
    "assign": (r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", SECRET, True),
    "access": (r"AKIA[A-Z0-9]{12,}", WHO, True),
    "hex": (r"[0-9a-f]{32,}", SECRET, True),
    "login": (r"""(?i)\b(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]{3,}""", WHO, False),
    "random": (r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])", SECRET, False),
    "address": (r"\b[a-z][a-z0-9+]{1,15}://[A-Za-z0-9.-]+(?::[0-9]+)?", WHERE, False),
}
LABELLED_VALUE = r"""^[^:=]*[:=]\x20*["']?"""  # what stands before the value of an assignment
LEAST_VALUE = 8  # characters in a labelled value
SCOPE = 300  # characters between the parts of one credential at most


def _matches(text: Column, kind: str) -> Column:
    """Every match of a kind, with the number of characters since the match before it."""
    pattern = F.lit(KINDS[kind][0])
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.split(text, KINDS[kind][0])
    pairs = F.arrays_zip(F.transform(between, lambda x: F.length(x)).alias("gap"), found.alias("match"))
    # The last gap has no match after it.
    pairs = F.filter(pairs, lambda x: x["match"].isNotNull())
    rows = F.transform(pairs, lambda x: F.struct(F.lit(kind).alias("kind"), x["gap"].alias("gap"), F.length(x["match"]).alias("length"), _strong(x["match"], kind).alias("valid")))
    return F.when(F.regexp_like(text, pattern), rows).otherwise(F.array().cast("array<struct<kind: string, gap: int, length: int, valid: boolean>>"))


def _strong(match: Column, kind: str) -> Column:
    if kind == "assign":
        return F.length(F.regexp_replace(match, LABELLED_VALUE, "")) >= LEAST_VALUE
    return F.length(match) >= 0


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """The secrets in each text.

    assign, access and hex are reported wherever they stand: a labelled value of at least 8
    characters, an access key of at least 16, and at least 32 hexadecimal digits. login
    and random are reported if a secret or, in turn, an access key or login begins within
    `scope` characters of them; address if both do. Matches of one kind don't overlap; the leftmost counts.

    Returns one row for each row of docs: id_col and spans, an array of (start, place, kind,
    end, alone) by start and then kind, in characters from 0, end exclusive; place is the
    kind's number and alone tells that it needs no other part. The secrets themselves are
    not copied. A null or empty text has no spans, and an empty table gives an empty result.
    Repeated rows are searched each for itself.
    """
    found = F.concat(*(_matches(F.col("text"), kind) for kind in KINDS))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).select(F.monotonically_increasing_id().alias("row"), "id", F.when(F.col("text").isNotNull(), found).alias("found"))
    rows = stage_table(rows, "secret_matches")

    place = F.lit(0)
    part, alone = F.lit(""), F.lit(False)
    for i, (kind, (_, role, strong)) in enumerate(KINDS.items()):
        here = F.col("kind") == kind
        place, part, alone = F.when(here, i).otherwise(place), F.when(here, role).otherwise(part), F.when(here, strong).otherwise(alone)
    spans = rows.select("row", F.posexplode("found").alias("i", "m")).select("row", "i", "m.*")
    end = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy("row", "kind").orderBy("i"))
    spans = spans.withColumn("end", end).filter("valid").select("row", "kind", (F.col("end") - F.col("length")).alias("start"), "end", place.alias("place"), part.alias("part"), alone.alias("alone"))

    # The join of parts by distance: a frame around each span, so no pairs are made.
    near = Window.partitionBy("row").orderBy("start").rangeBetween(-scope, scope)
    has = {role: F.max(F.col("part") == role).over(near) for role in (WHO, SECRET)}
    spans = spans.withColumn("who", has[WHO]).withColumn("secret", has[SECRET]).filter("alone or who and secret")
    spans = spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "place", "kind", "end", "alone"))).alias("spans"))
    none = F.array().cast(spans.schema["spans"].dataType)
    return rows.select("row", "id").join(spans, "row", "left").select(F.col("id").alias(id_col), F.coalesce("spans", none).alias("spans"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in each row of `documents`."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = listed(F.filter("spans", lambda s: s["alone"]))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(base, 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
