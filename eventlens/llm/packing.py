"""Packing documents into fixed-length training sequences by bin completion.

Only the lengths matter for how documents fit together, and there are no more different
lengths than a sequence has tokens. So the search runs on a table of lengths and their
counts, whose size does not depend on the corpus, and finds fillings with the number of
times each is used. Spark then gives every document a place in one of them.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterator
from operator import neg

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.tokens import END, default_tokenizer, encoder
from eventlens.llm.words import text_blocks
from eventlens.sources.staging import stage_table

CAPACITY = 2048
SLICES = 256  # parts in which the documents of one length are numbered


def fillings(room: int, counts: dict[int, int], most: int = 4, steps: int = 400) -> list[tuple[int, ...]]:
    """Undominated ways to fill `room` from the lengths in counts, least waste first.

    Lengths are tried from the largest down, each as often as it fits, so the first filling
    found is the best fit; it is always completed, however few `steps` there are. Going back,
    the search takes one document fewer of a length. A filling is
    dominated if one of its lengths could give way to a longer one that is free, or if
    another document would still fit.
    """
    lengths = sorted((x for x, n in counts.items() if n and x <= room), reverse=True)
    found: list[tuple[int, tuple[int, ...]]] = []
    stack: list[tuple[int, int, int, dict[int, int]]] = []

    def go_on(at: int, left: int, chosen: dict[int, int]) -> None:
        at = max(at, bisect_left(lengths, -left, key=neg))
        times = min(left // lengths[at], counts[lengths[at]]) if at < len(lengths) else 0
        stack.append((at, times, left, chosen))

    go_on(0, room, {})
    while stack and (steps > 0 or not found):
        steps -= 1
        at, times, left, chosen = stack.pop()
        if at < len(lengths):
            length = lengths[at]
            if times and length < left and at + 1 < len(lengths):  # fewer of the shortest would only waste room
                stack.append((at, times - 1, left, chosen))
            go_on(at + 1, left - times * length, chosen | {length: times})
            continue
        spare = any(counts[x] > chosen.get(x, 0) for x in lengths[bisect_left(lengths, -left, key=neg):])
        longer = left < 64 and any(counts.get(x, 0) > chosen.get(x, 0) for y, n in chosen.items() if n for x in range(y + 1, y + left + 1))
        if not spare and (not longer or not found):
            found.append((left, tuple(x for x, n in chosen.items() for _ in range(n))))
            if not left and len(found) >= most:
                break
    return [f for _, f in sorted(found, key=lambda f: (f[0], len(f[1])))[:most]]


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY, nodes: int = 20_000) -> list[tuple[int, tuple[int, ...]]]:
    """Fillings of sequences and how often each is used, with as few sequences as found.

    Each step completes a sequence around the longest document left and repeats it while the
    counts allow. The first descent takes the best fit everywhere. If that needs more
    sequences than the tokens alone ask for, the search goes back to other undominated
    fillings, leaves every branch that can't beat the best plan, and ends after `nodes` steps.
    """
    total = sum(x * n for x, n in counts.items())
    bound = -(-total // capacity)
    best: list[tuple[int, tuple[int, ...]]] | None = None
    fewest = sum(counts.values()) + 1
    left = dict(counts)
    path: list[tuple[int, tuple[int, ...]]] = []
    choices: list[list[tuple[int, ...]]] = []
    used, tokens = 0, total

    def undo() -> None:
        nonlocal used, tokens
        times, filling = path.pop()
        used -= times
        for x in filling:
            left[x] += times
            tokens += times * x

    while True:
        nodes -= 1
        if not tokens:
            if used < fewest:
                best, fewest = list(path), used
        if tokens and used + -(-tokens // capacity) < fewest:
            longest = max(x for x, n in left.items() if n)
            left[longest] -= 1
            choices.append([(longest, *f) for f in reversed(fillings(capacity - longest, left))])
            left[longest] += 1
        else:
            if fewest == bound or not path:
                break
            undo()
        while choices and not choices[-1]:
            choices.pop()
            if path:
                undo()
        if not choices or best is not None and (fewest == bound or nodes < 0):
            break
        filling = choices[-1].pop()
        times = min(left[x] // filling.count(x) for x in set(filling))
        path.append((times, filling))
        used += times
        for x in filling:
            left[x] -= times
            tokens -= times * x
    return best or []


def _pieces(tokenizer: str, capacity: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches, "text", limit=1 << 20):
            text, piece, start, parts = [], [], [], []
            for i, ids in enumerate(encoder(tokenizer).encode([t.decode() for t in texts])):
                ids += END.to_bytes(4, "little")
                at, end = 0, (len(ids) // 4 - 1) % capacity + 1  # the first piece takes what the others leave
                while at * 4 < len(ids):
                    text.append(i)
                    piece.append(-(-at // capacity))
                    start.append(at)
                    parts.append(ids[at * 4:end * 4])
                    at, end = end, end + capacity
            columns = {"id": rows.column("id").take(pa.array(text, pa.int64())), "piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()),
                       "length": pa.array([len(p) // 4 for p in parts], pa.int64()), "ids_crc32": pa.array([zlib.crc32(p) for p in parts], pa.int64())}
            if with_ids:
                columns["ids"] = pa.array(parts, pa.binary())
            yield pa.RecordBatch.from_pydict(columns)
    return run


def _places(plan: list[tuple[int, tuple[int, ...]]]):
    """Turns the number of a piece among those of its length into a sequence and an offset."""
    slots: dict[int, list[tuple[int, int, int, int]]] = {}
    given: dict[int, int] = {}
    sequence = 0
    for times, filling in plan:
        offset = 0
        for length in dict.fromkeys(filling):
            each = filling.count(length)
            slots.setdefault(length, []).append((given.get(length, 0), each, sequence, offset))
            given[length] = given.get(length, 0) + times * each
            offset += each * length
        sequence += times
    table = {length: np.array(s, np.int64).T for length, s in slots.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            place = np.zeros((2, len(batch)), np.int64)
            for x in np.unique(length):
                rows = np.flatnonzero(length == x)
                first, each, sequence, offset = table[int(x)]
                slot = np.searchsorted(first, number[rows], side="right") - 1
                turn = number[rows] - first[slot]
                place[:, rows] = sequence[slot] + turn // each[slot], offset[slot] + turn % each[slot] * x
            keep = [n for n in batch.schema.names if n != "number"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in keep), pa.array(place[0]), pa.array(place[1])], [*keep, "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY, tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """The place of each document's tokens in sequences of at most `capacity` tokens.

    A document is its token ids and the end id 0. One longer than a sequence is cut into full
    pieces, of which the first may be shorter; no other is cut. tokenizer is a file that every
    executor can open (default: the byte-level BPE file in TOKENIZER_DIR).

    Returns one row for each piece: id_col, piece (from 0), start (its document's ids before
    it), length, ids_crc32 (of its little-endian unsigned 32-bit ids), sequence_id and offset;
    with_ids adds the ids themselves. Pieces of a sequence lie side by side from offset 0. A
    null text counts as empty and has the end id only. Repeated rows are packed each for
    itself. An empty table gives an empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    columns = f"id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    pieces = stage_table(rows.mapInArrow(_pieces(tokenizer or default_tokenizer(), capacity, with_ids), columns), "token_pieces")

    pieces = pieces.withColumn("slice", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(SLICES)))
    sizes = pieces.groupBy("length", "slice").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most `capacity` rows
    before = sizes.select("length", "slice", (F.sum("n").over(Window.partitionBy("length").orderBy("slice")) - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "slice").orderBy("id", "start"))
    numbered = pieces.withColumn("within", within).join(before, ["length", "slice"]).withColumn("number", F.col("before") + F.col("within") - 1)
    names = ["id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    placed = numbered.select(*names, "number").mapInArrow(_places(plan_sequences(counts, capacity)), columns + ", sequence_id long, offset long")
    return placed.withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of `documents` in sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
