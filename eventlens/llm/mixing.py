"""Mixing sources to target weights by Pareto order sampling.

A source whose target is f times its size gives every document floor(f) whole copies.
The rest of the target is a sample without replacement. Each document has a probability
of inclusion in proportion to its size, such that the expected words are just those
wanted; documents that would need a probability of 1 or more are taken for certain. The
others are ranked by random odds divided by inclusion odds and taken in that order until
the next one doesn't fit. What is then left of the target is filled by size, largest first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.sources.staging import stage_table

WORD = r"[^\x20\x09-\x0D]+"
PARTS = 1024  # parts in which the ranks of one source are added up
BANDS = 50  # bands of document sizes for one unit of their logarithm; a band shares its probability


def word_count(text: Column) -> Column:
    """Number of words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycling_weights(docs: DataFrame, source_col: str = "source", weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weights dealt in turn to the sources in code-point order, a null source last: columns source and weight."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row for each source
    return docs.select(F.col(source_col).alias("source")).distinct().select("source", F.get(F.array(*map(F.lit, weights)), place % len(weights)).alias("weight"))


def source_targets(sizes: DataFrame, most: int = 3) -> DataFrame:
    """Adds `target` to one row per source (source, weight, source_size): its share of all sizes by weight.

    No target is above `most` times its source's size. What such a limit frees goes to the
    other sources by weight, until none is above its own.
    """
    # In order of limit by weight, the sources that stop at their limits come first.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    limit = F.col("source_size") * most
    level = (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = sizes.withColumn("level", level).withColumn("stops", limit <= F.col("weight") * F.col("level"))
    shared = F.max(F.when(~F.col("stops"), F.col("level"))).over(Window.partitionBy())
    return rows.withColumn("target", F.when(F.col("stops"), limit.cast("double")).otherwise(F.col("weight") * shared)).drop("level", "stops")


def _added_before(rows: DataFrame, value: str, *keys: str) -> DataFrame:
    """Adds `before`: `value` of all rows with the same source, other keys and a smaller place, added up part by part."""
    rows = rows.withColumn("part", F.floor(F.col("place") * PARTS))
    parts = rows.groupBy("source", *keys, "part").agg(F.sum(value).alias("total"))
    earlier = Window.partitionBy("source", *keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("source").alias("s"), *keys, "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("parts_before"))
    within = Window.partitionBy("source", *keys, "part").orderBy("place", "row").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("within", F.coalesce(F.sum(value).over(within), F.lit(0))).alias("r")
    same = F.col("source").eqNullSafe(F.col("s"))
    for key in (*keys, "part"):
        same &= F.col(f"r.{key}") == F.col(f"p.{key}")
    return rows.join(parts.alias("p"), same).select("r.*", (F.col("parts_before") + F.col("within")).alias("before")).drop("part", "within")


def _band(size: Column) -> Column:
    return F.round(F.ln(size) * BANDS).cast("int")


def inclusion_odds(drawn: DataFrame) -> DataFrame:
    """Probability of inclusion for each source and band of sizes, from rows (source, size, left).

    Probabilities `p` are in proportion to the band's mean size, at most 1, and give `left`
    words of the source in expectation. `open` is what is left of these once all documents
    with p = 1 are taken, and `usual` the source's mean log-odds of the others.
    """
    bands = drawn.groupBy("source", _band(F.col("size")).alias("band")).agg(
        F.sum("size").alias("words"), F.avg("size").alias("mean"), F.count("*").alias("documents"), F.first("left").alias("left"))
    source, largest = Window.partitionBy("source"), Window.partitionBy("source").orderBy(F.desc("band"))
    larger = F.coalesce(F.sum("words").over(largest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum(F.col("words") * F.col("mean")).over(largest.rowsBetween(0, Window.unboundedFollowing))
    bands = bands.withColumn("certain", F.col("mean") * (F.col("left") - larger) >= rest)
    bands = bands.withColumn("open", F.col("left") - F.sum(F.when(F.col("certain"), F.col("words")).otherwise(0)).over(source))
    scale = F.col("open") / F.sum(F.when(~F.col("certain"), F.col("words") * F.col("mean"))).over(source)
    bands = bands.withColumn("p", F.when(F.col("certain"), 1.0).otherwise(F.least(scale * F.col("mean"), F.lit(1 - 1e-9))))
    some = F.when(~F.col("certain"), F.col("documents"))
    usual = F.sum(some * F.ln(F.col("p") / (1 - F.col("p")))).over(source) / F.sum(some).over(source)
    return bands.select("source", "band", "p", "open", usual.alias("usual"))


def _fill(spare: DataFrame) -> DataFrame:
    """Documents that fill what is `left` of each source, taking the largest size that fits as often as it does."""
    sizes = spare.groupBy("source", "size").agg(F.count("*").alias("n"), F.first("left").alias("left"))
    sizes = sizes.groupBy("source").agg(F.first("left").alias("left"), F.sort_array(F.collect_list(F.struct("size", "n")), asc=False).alias("sizes"))

    def take(state: Column, size: Column) -> Column:
        n = F.least(size["n"], F.floor(state["left"] / size["size"]))
        more = F.struct((state["left"] - n * size["size"]).alias("left"), F.concat(state["sizes"], F.array(F.struct(size["size"].alias("size"), n.alias("n")))).alias("sizes"))
        return F.when(n > 0, more).otherwise(state)

    start = F.struct(F.col("left"), F.expr("CAST(array() AS array<struct<size: bigint, n: bigint>>)").alias("sizes"))
    wanted = sizes.select(F.col("source").alias("s"), F.inline(F.aggregate("sizes", start, take)["sizes"]).alias("wanted_size", "n"))
    fits = F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("wanted_size"))
    rows = spare.withColumn("one", F.lit(1)).join(wanted, fits).drop("s", "wanted_size")
    return _added_before(rows, "one", "size").filter("before < n")


def _row_hash(id_col: str, text_col: str, source_col: str) -> Column:
    """The same number for rows that the mix can't tell apart: equal id, source and text."""
    return F.xxhash64(id_col, source_col, F.col(source_col).isNull(), text_col)


def copies_to_mix(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", most: int = 3, seed: int = 1) -> DataFrame:
    """How often each document goes into a mix as large as docs, with sources in the given weights.

    weights: one row for each source in docs (source, weight above 0); a null source counts
    as one. Sizes are numbers of words. A target is never above `most` times its source's
    size, and no document has more copies than that.

    Returns one row for each row of docs: row (its hash), id, source, size, source_size,
    target (words wanted from its source) and copies. Words taken from a source fall short of
    its target by less than its smallest document that was left out. The same rows and seed give the same copies. A null or empty text has no words and
    gets the whole copies only; equal rows may differ in copies by one. A null id is a value
    like others. An empty table gives an empty result.
    """
    rows = docs.select(_row_hash(id_col, text_col, source_col).alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    rows = stage_table(rows, "document_sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sizes = sizes.join(weights.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    targets = source_targets(sizes, most).withColumn("whole", F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0)))
    targets = stage_table(targets.withColumn("left", F.col("target") - F.col("whole") * F.col("source_size")), "source_targets")

    drawn = rows.filter("size > 0").join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).filter("left >= 1 and whole < " + str(most))
    drawn = drawn.select("row", "id", "source", "size", "left")
    odds = stage_table(inclusion_odds(drawn), "inclusion_odds").withColumnRenamed("source", "s")
    drawn = drawn.drop("left").join(odds, F.col("source").eqNullSafe(F.col("s")) & (_band(F.col("size")) == F.col("band"))).drop("s", "band")

    # Only the order within a source counts, so log-odds are taken relative to the source's
    # usual ones: that spreads the places over all parts.
    u = (F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(1 << 52)) + 0.5) / (1 << 52)
    rank = u / (1 - u) / (F.col("p") / (1 - F.col("p"))) * F.exp("usual")
    ranked = drawn.filter("p < 1 and size <= open").select("row", "id", "source", "size", "open", (rank / (1 + rank)).alias("place"))
    ranked = stage_table(_added_before(ranked, "size").withColumn("fits", F.col("before") + F.col("size") <= F.col("open")), "ranked_documents")
    used = ranked.groupBy(F.col("source").alias("s")).agg(F.sum(F.when(F.col("fits"), F.col("size")).otherwise(0)).alias("used"))
    spare = ranked.filter("not fits").join(used, F.col("source").eqNullSafe(F.col("s"))).withColumn("left", F.col("open") - F.col("used"))
    spare = spare.filter("size <= left").select("row", "source", "size", "place", "left")
    taken = drawn.filter("p = 1").select("row").unionByName(ranked.filter("fits").select("row")).unionByName(_fill(spare).select("row"))

    extra = taken.groupBy("row").agg(F.count("*").alias("extra"))
    number = F.row_number().over(Window.partitionBy("row").orderBy("id"))
    out = rows.withColumn("number", number).join(extra, "row", "left").join(targets.drop("weight", "left").withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    copies = F.col("whole") + F.when(F.col("number") <= F.col("extra"), 1).otherwise(0)
    return out.select("row", "id", "source", "size", "source_size", "target", copies.cast("int").alias("copies"))


def mix_sources(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", most: int = 3, seed: int = 1) -> DataFrame:
    """The mix itself: the rows of docs, each as often as copies_to_mix says, with the columns of docs."""
    copies = copies_to_mix(docs, weights, id_col, text_col, source_col, most, seed)
    # Equal rows are interchangeable, so they share all their copies evenly; the first ones take what is over.
    total = copies.groupBy("row").agg(F.sum("copies").alias("copies"), F.count("*").alias("rows")).filter("copies > 0").withColumnRenamed("row", "_row")
    one = docs.select(F.struct("*").alias("doc"), _row_hash(id_col, text_col, source_col).alias("_row")).join(total, "_row")
    number = F.row_number().over(Window.partitionBy("_row").orderBy(F.xxhash64("doc")))
    each = F.floor((F.col("copies") + F.col("rows") - number) / F.col("rows")).cast("int")
    return one.select("doc", each.alias("n")).filter("n > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("n")))).select("doc.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of `documents` takes from each, with sources weighing 1, 2, 3 in turn."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    mix = copies_to_mix(docs, cycling_weights(docs))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
