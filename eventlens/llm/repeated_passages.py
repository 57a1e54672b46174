"""Removal of passages that stand elsewhere in the corpus, by factoring each text against all others.

Every text is cut into blocks at places that depend only on the words around them: a block is a
run of windows (35 words each) whose smallest 8-word hash, the anchor, is at the same place.
Equal passages are therefore cut alike wherever they stand, and the table of blocks is an index of
the whole corpus.

A text is parsed from left to right into factors, as in relative Lempel-Ziv compression: a block that
stands elsewhere starts a factor, which goes on for as long as the blocks after it stand after
that place too. Where a factor ends, the next block shares only its anchor with other texts; there
each window is looked up by its own hash. So the work follows the ends of passages, not their
length or number of copies. All words of factors and of windows found that way go.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.words import Sequences, text_blocks, word_hashes
from eventlens.sources.staging import stage_table

ANCHOR = 8  # words in an anchor, or the window if that is shorter
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _least_in_runs(values: np.ndarray, n: int) -> np.ndarray:
    """Where the smallest of every n consecutive values stands, the first if there are several."""
    at, size = np.arange(len(values)), 1
    while size < n:
        step = min(size, n - size)
        left, right = at[:-step], at[step:]
        at, size = np.where(values[left] <= values[right], left, right), size + step
    return at


def _blocks(window: int):
    """Blocks of each text: the first window's word number, the number of windows, the anchor and the hash of all words covered."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = min(ANCHOR, window)
        for rows, texts in text_blocks(batches, "text"):
            hashes, first = word_hashes(texts)
            if len(hashes) < window:
                continue
            runs = Sequences(hashes)
            grams = runs.every(gram)
            anchor = _least_in_runs(grams, window - gram + 1)
            text = np.repeat(np.arange(len(texts)), np.diff(first))
            begin, end = text[:len(anchor)], text[window - 1:]
            change = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (begin[1:] != begin[:-1]) | (end[1:] != end[:-1]))))
            n = np.diff(np.append(change, len(anchor)))
            whole = begin[change] == end[change]
            change, n = change[whole], n[whole]
            yield pa.RecordBatch.from_arrays([
                rows.column("doc").take(pa.array(begin[change])), pa.array((change - first[begin[change]]).astype(np.int64)), pa.array(n.astype(np.int32)),
                pa.array(grams[anchor[change]].view(np.int64)), pa.array(runs.hash(change, n + window - 1).view(np.int64))], ["doc", "start", "n", "anchor", "content"])
    return run


def _windows(window: int):
    """Hash of every window of the blocks listed for a text; known: the block's content is repeated as a whole."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches, "text"):
            hashes, first = word_hashes(texts)
            runs = Sequences(hashes)
            listed = rows.column("blocks")
            counts = np.diff(listed.offsets.to_numpy())
            start, n, known = (listed.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(3))
            text = np.repeat(np.arange(len(texts)), counts)
            each = np.repeat(np.arange(len(n)), n)
            at = start[each] + np.arange(len(each)) - np.repeat(np.cumsum(n) - n, n)
            for i in range(0, len(at), 100_000):
                e, a = each[i:i + 100_000], at[i:i + 100_000]
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc").take(pa.array(text[e])), pa.array(a), pa.array(known[e]),
                    pa.array(runs.hash(first[text[e]] + a, window).view(np.int64))], ["doc", "start", "known", "hash"])
    return run


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_blocks(batches, "text"):
        spans, totals, removed, kept = rows.column("spans").to_pylist(), [], [], []
        for text, covered in zip(texts, spans):
            words = _WORD.findall(text)
            totals.append(len(words))
            if covered:
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, [s["start"] for s in covered], 1)
                np.add.at(edges, [s["start"] + s["n"] for s in covered], -1)
                stay = np.cumsum(edges[:-1]) == 0
                words = [words[i] for i in np.flatnonzero(stay)]
            removed.append(totals[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays([
            rows.column("id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()),
            pa.array([hashlib.sha256(k).hexdigest() for k in kept]), rows.column("spans")], ["id", "n_words", "n_removed", "kept_text", "kept_sha256", "spans"])


def _factors(known: DataFrame, window: int) -> DataFrame:
    """doc, start and n (words) of the longest runs of blocks that stand one after another in another place too."""
    place = F.struct("doc", "start")
    other = F.when(F.col("first") == place, F.col("last")).otherwise(F.col("first"))
    rows = known.select("doc", "start", "n", other["doc"].alias("other"), (other["start"] - F.col("start")).alias("shift"))
    order = Window.partitionBy("doc").orderBy("start")
    goes_on = (F.lag(F.col("start") + F.col("n")).over(order) == F.col("start")) & (F.lag("other").over(order) == F.col("other")) & (F.lag("shift").over(order) == F.col("shift"))
    rows = rows.withColumn("factor", F.sum(F.when(goes_on, 0).otherwise(1)).over(order))
    return rows.groupBy("doc", "factor").agg(F.min("start").alias("start"), (F.max(F.col("start") + F.col("n")) - F.min("start") + window - 1).cast("int").alias("n")).drop("factor")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """Each text without the words covered by a window that also starts somewhere else.

    A window is `window` consecutive words of one text, compared letter by letter; the
    other place may be in the same text, and both lose the words. Windows are judged on
    the texts as given.

    Returns one row for each row of docs: id_col, n_words, n_removed, kept_text (the kept
    words joined by one space), kept_sha256 (lowercase hex of its UTF-8) and spans (start
    and number of words, in word numbers from 0; they may overlap; null if none). A null,
    empty or short text has no window and keeps its words; repeated rows are places of
    their own, so each loses what it shares with the other. An id may be null or repeated.
    An empty table gives an empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.xxhash64(id_col, text_col).alias("doc"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    blocks = stage_table(rows.select("doc", "text").mapInArrow(_blocks(window), "doc long, start long, n int, anchor long, content long"), "text_blocks")

    # What is known of an anchor, a content or a window is written as one row each before it is joined to its
    # places, so Spark can split a passage that stands in a large share of all texts over many tasks.
    shared = blocks.groupBy("anchor").agg(F.count("*").alias("places"), (F.min("content") != F.max("content")).alias("open")).filter("places > 1")
    found = stage_table(blocks.join(stage_table(shared.drop("places"), "shared_anchors"), "anchor"), "indexed_blocks")
    place = F.struct("doc", "start")
    contents = stage_table(found.groupBy("content").agg((F.count("*") > 1).alias("known"), F.min(place).alias("first"), F.max(place).alias("last")), "block_contents")
    parsed = found.join(contents, "content").select("doc", "start", "n", "first", "last", "known", "open")
    parsed = stage_table(parsed, "parsed_blocks")

    # One block of each content is enough to look its windows up.
    listed = parsed.filter(F.col("open") & (F.col("first") == place)).groupBy("doc").agg(F.collect_set(F.struct("start", "n", "known")).alias("blocks"))
    edges = rows.select("doc", "text").join(listed.hint("merge"), "doc").mapInArrow(_windows(window), "doc long, start long, known boolean, hash long")
    edges = stage_table(edges, "factor_ends")
    repeated = edges.groupBy("hash").agg(F.count("*").alias("places"), F.max("known").alias("known")).filter("places > 1 or known").select("hash")
    spans = edges.filter("not known").join(stage_table(repeated, "repeated_windows"), "hash").select("doc", "start", F.lit(window).cast("int").alias("n"))
    spans = _factors(parsed.filter("known"), window).unionByName(spans)
    spans = spans.groupBy("doc").agg(F.collect_set(F.struct("start", "n")).alias("spans"))
    out = rows.join(spans.hint("merge"), "doc", "left").select("id", "text", "spans").mapInArrow(
        _without_spans, f"id {kind}, n_words long, n_removed long, kept_text string, kept_sha256 string, spans array<struct<start: long, n: int>>")
    return out.withColumnRenamed("id", id_col)


def passage_report(spark, data_dir: str) -> DataFrame:
    """Words in each row of `documents`, words that repeated passages take, and the digest of what is left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")
