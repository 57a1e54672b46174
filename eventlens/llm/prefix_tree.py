"""The tree of all beginnings that conversations share.

Turns become ids in columns, eight to a block. One ROLLUP over these columns counts every
beginning of every conversation at once; a longer conversation goes on in further blocks, and
each block is keyed by the node where the one before it ended. What a subtree adds up to follows
from a second ROLLUP, as each node belongs to the smallest conversation that passes through it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.mixing import word_count
from eventlens.sources.staging import stage_table

WIDTH = 8  # turns in a block


def number_turns(turns: DataFrame) -> DataFrame:
    """conv_id, place, role and text of each turn; places count from 1 by turn, a null turn first.

    `turn` is a whole number. Turns of one conversation with the same number are ordered by role
    and text. A null role or text is taken as empty. Long conversations are sorted in ranges of
    turn numbers, and each range starts from the count of those before it.
    """
    part = F.shiftright(F.col("turn").cast("long"), 10).alias("part")
    sizes = turns.groupBy("conv_id", part).count()
    before = F.sum("count").over(Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select(F.col("conv_id").alias("c"), F.col("part").alias("p"), F.coalesce(before, F.lit(0)).alias("before"))
    filled = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", part, *filled)
    rows = rows.withColumn("place", F.row_number().over(Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")))
    rows = rows.join(sizes, (F.col("conv_id") == F.col("c")) & F.col("part").eqNullSafe(F.col("p")))
    return rows.select("conv_id", (F.col("place") + F.col("before")).alias("place"), "role", "text")


def _turn_ids(places: DataFrame) -> DataFrame:
    """conv_id, place, words and two ids of each turn. The ids depend on the place, so those of a
    beginning, combined by exclusive or, make 128 bits that tell it from every other."""
    digest = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"), 256)
    rows = places.select("conv_id", F.col("place").cast("long").alias("place"), word_count(F.col("text")).alias("words"), digest.alias("digest"))
    return rows.select("conv_id", "place", "words", *(F.xxhash64(F.lit(seed), "place", "digest").alias(name) for seed, name in ((1, "a"), (2, "b"))))


def _blocks(ids: DataFrame) -> DataFrame:
    """One row for each conversation and eight turns: ids t1 to t8 (null past the end), the key
    a, b of all turns before the block, and the number of their words."""
    slot = (F.col("place") - 1) % WIDTH
    columns = [F.max(F.when(slot == i, F.col(c))).alias(f"{c}{i + 1}") for i in range(WIDTH) for c in ("a", "b", "words")]
    totals = [F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("words").alias("words")]
    rows = ids.groupBy("conv_id", F.floor((F.col("place") - 1) / WIDTH).alias("block")).agg(*columns, *totals)
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = [F.coalesce(f(c).over(before), F.lit(0)).alias(c) for f, c in ((F.bit_xor, "a"), (F.bit_xor, "b"), (F.sum, "words"))]
    turns = [F.when(F.col(f"a{i}").isNotNull(), F.struct(*(F.col(f"{c}{i}").alias(c) for c in ("a", "b", "words")))).alias(f"t{i}") for i in range(1, WIDTH + 1)]
    return rows.select("conv_id", "block", *earlier, *turns)


def _roll_up(blocks: DataFrame, *aggregates: str) -> DataFrame:
    """One row for each beginning: its key a, b, that of its parent, depth, the words before its
    last turn, and the aggregates over all conversations that start with it."""
    names = [f"t{i}" for i in range(1, WIDTH + 1)]
    rows = blocks.sparkSession.sql(f"""
        SELECT a, b, words, block, {', '.join(names)}, grouping_id() AS left_out, {', '.join(aggregates)}
        FROM {{blocks}} GROUP BY a, b, words, block, ROLLUP({', '.join(names)})""", blocks=blocks)
    # A row stands for a node if every column that it keeps holds a turn.
    turns = reduce(Column.__add__, (F.col(n).isNotNull().cast("int") for n in names))
    rows = rows.filter((turns > 0) & (turns + F.bit_count("left_out") == WIDTH))
    own = F.coalesce(*map(F.col, reversed(names)))
    kept = lambda c: [F.coalesce(F.col(n)[c], F.lit(0)) for n in names]
    a, b = (reduce(Column.bitwiseXOR, kept(c), F.col(c)) for c in ("a", "b"))
    return rows.select(
        a.alias("a"), b.alias("b"), a.bitwiseXOR(own["a"]).alias("parent_a"), b.bitwiseXOR(own["b"]).alias("parent_b"), (F.col("block") * WIDTH + turns).alias("depth"),
        (reduce(Column.__add__, kept("words"), F.col("words")) - own["words"]).alias("words_before"), *(a.rsplit(" ", 1)[1] for a in aggregates))


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, fed range by range, so no list is held as a whole."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
            if node == (a, b):
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append({"a": node[0], "b": node[1], "ends_sha256": digest.hexdigest()})
            node, digest = (a, b), hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_pylist(done, schema)
    if node:
        yield pa.RecordBatch.from_pylist([{"a": node[0], "b": node[1], "ends_sha256": digest.hexdigest()}], schema)


def _hash_ends(convs: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids, ascending and joined by commas."""
    lists = convs.groupBy("a", "b", F.shiftright("conv_id", 12).alias("range"))  # 4096 ids at most
    lists = lists.agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ordered = lists.repartition("a", "b").sortWithinPartitions("a", "b", "range")
    return ordered.select("a", "b", "ids").mapInArrow(_hash_lists, "a long, b long, ends_sha256 string")


def prefix_tree(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning (the first so many turns) of the conversations in `turns`.

    turns has conv_id and turn (whole numbers), role and text; number_turns tells how they are
    ordered. `ids` may name conversations (conv_id) without turns as well. Extra columns are
    ignored. Returned are, for each node:

    - conv_id: the smallest conversation that starts with it, and depth: its number of turns, so
      its text is the first `depth` turns of that conversation; the root has depth 0
    - parent_conv_id: conv_id of the beginning one turn shorter (root: null)
    - n_convs: conversations that start with it, and n_children: beginnings one turn longer
    - n_leaves: beginnings from here on that nothing continues, itself included
    - saved_tokens: words that need no second processing if every beginning from here on is
      processed once for all its conversations
    - ends_sha256: SHA-256 of the ids of the conversations that end here, ascending, joined by
      commas (none: that of an empty text)

    Without conversations the result is empty.
    """
    places = stage_table(_turn_ids(number_turns(turns)), "turn_ids")
    blocks = stage_table(_blocks(places), "turn_blocks")
    nodes = stage_table(_roll_up(blocks, "min(conv_id) AS conv_id"), "beginnings")
    children = nodes.groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count("*").alias("n_children"))

    # A node belongs to the smallest conversation through it, and so does all that this conversation
    # says from there on. `known` are a conversation's words before the first node of its own.
    owners = nodes.join(children, ["a", "b"], "left").groupBy("conv_id").agg(F.min("words_before").alias("known"), F.max(F.col("n_children").isNull().cast("int")).alias("leaf"))
    convs = places.groupBy("conv_id").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("words").alias("words"))
    if ids is not None:
        silent = ids.select(F.col("conv_id"), *(F.lit(0).cast("long").alias(c) for c in ("a", "b", "words")))
        convs = convs.union(silent).groupBy("conv_id").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("words").alias("words"))
    convs = convs.join(owners, "conv_id", "left").select("conv_id", "a", "b", F.coalesce("known", "words").alias("known"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    convs = stage_table(convs, "conversation_ends")

    aggregates = ["count(*) AS n_convs", "min(conv_id) AS conv_id", "sum(known) AS known", "min_by(known, conv_id) AS own_known", "sum(leaf) AS n_leaves"]
    nodes = _roll_up(blocks.join(convs.select("conv_id", "known", "leaf"), "conv_id"), *aggregates)
    zero = F.lit(0).cast("long")
    root = convs.agg(*map(F.expr, aggregates)).filter("n_convs > 0").select(
        zero.alias("a"), zero.alias("b"), F.lit(None).cast("long").alias("parent_a"), F.lit(None).cast("long").alias("parent_b"), zero.alias("depth"), zero.alias("words_before"), "*")
    nodes = stage_table(nodes.unionByName(root), "tree_nodes")

    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    rows = nodes.join(children, ["a", "b"], "left").join(_hash_ends(convs), ["a", "b"], "left").join(parents, ["parent_a", "parent_b"], "left")
    saved = F.col("known") - F.col("own_known") - (F.col("n_convs") - 1) * F.col("words_before")
    return rows.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"), F.greatest("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
        saved.alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
