"""Near-duplicate documents by HyperMinHash sketches and a check of the full word sets.

Each document becomes its set of word shingles. One hash per shingle picks one
of 128 buckets; a bucket keeps its smallest hash as a 16-bit register: the
position of the leading one bit and the ten bits after it. Documents that
agree in all four registers of one of 32 bands become candidates. Two
documents with similarity 0.8 share no band about once in 10 million pairs.
Candidates whose registers agree too rarely, after taking off the agreement
expected by chance, are dropped; the others are compared on their full sets, as are all
candidates with fewer shingles than registers, for which the agreement says too little.

Documents with equal sets are one node from the start. Within a group of
candidates each member is first compared with a few members drawn at random,
which joins nearly all of a large group of copies at a cost in proportion to its
size. For members that are still apart, an exact join on their rarest shingles names
the only pairs that can still be similar enough, so no link that could join two
components is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.components import connected_components
from eventlens.llm.words import Sequences, mix, text_blocks, word_hashes
from eventlens.sources.staging import stage_table

REGISTERS = 128
BAND = 4  # registers in a band
MANTISSA = 10  # bits kept below the leading one
MARGIN = 0.17  # an estimate this far below the threshold settles that two sets differ: over four standard errors
DRAWS = 2  # turns of comparing with random members before the exact join of the rest

_BUCKET_BITS = REGISTERS.bit_length() - 1
_FLOORS = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(64 - _BUCKET_BITS)
_PROBES = np.random.Generator(np.random.PCG64(7)).integers(0, REGISTERS, (32, REGISTERS))
_ORDERS = np.random.Generator(np.random.PCG64(8)).random((REGISTERS, REGISTERS))


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles; a shorter text is one shingle, one without words has none."""
    hashes, first = word_hashes(texts, fold_case=True)
    runs = Sequences(hashes)
    every = runs.every(words)
    return [np.unique(every[a:b - words + 1]) if b - a >= words else runs.hash(np.array([a]), b - a) if b > a else every[:0] for a, b in zip(first[:-1], first[1:])]


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 16-bit registers for each set; an empty bucket borrows the register of a bucket drawn for it."""
    least = np.zeros((len(sets), REGISTERS), np.uint64)
    for row, s in zip(least, sets):
        if len(s):
            at = np.minimum(np.searchsorted(s, _FLOORS), len(s) - 1)
            mine = s[at] >> np.uint64(64 - _BUCKET_BITS) == np.arange(REGISTERS, dtype=np.uint64)
            row[mine] = s[at][mine] << np.uint64(_BUCKET_BITS) | np.uint64(1)
    empty = (least == 0) & (least.any(1))[:, None]
    rows = np.flatnonzero(empty.any(1))
    found = least[rows]
    for probe in _PROBES:
        found = np.where(found == 0, least[rows][:, probe], found)
    for i in np.flatnonzero((found == 0).any(1)):  # sets of a few shingles: the first full bucket in an order of its own
        full, gaps = np.flatnonzero(least[rows[i]]), np.flatnonzero(found[i] == 0)
        found[i, gaps] = least[rows[i], full[_ORDERS[np.ix_(gaps, full)].argmin(1)]]
    least[rows] = found
    bits = least.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA)  # exponent and leading bits below it
    return np.where(least == 0, 0, np.minimum(bits - np.uint64(1023 << MANTISSA), np.uint64(65535))).astype("<u2")


def estimated_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Share of equal registers, less those expected to be equal by chance for sets of these sizes."""
    equal = (a == b).mean(1)
    # Two independent minima with rates n_a and n_b fall into one cell with this probability: a cell at x is
    # about x / (2 ln 2) / 2**MANTISSA wide, and the integral of that over both densities is n_a n_b / (n_a + n_b)**2.
    chance = n_a * n_b / (n_a + n_b) ** 2.0 / (2 * np.log(2)) / 2**MANTISSA
    return (equal - chance) / (1 - chance)


def _sketches(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches, "text"):
            sets = shingle_sets(texts, words)
            sums = [(int(mix(s).sum(dtype=np.uint64)), int(np.bitwise_xor.reduce(s)) if len(s) else 0) for s in sets]
            yield pa.RecordBatch.from_arrays([
                rows.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([x.to_bytes(8, "big") + y.to_bytes(8, "big") for x, y in sums], pa.binary()),
                pa.array([r.tobytes() for r in registers(sets)], pa.binary())], ["id", "n_shingles", "content", "sketch"])
    return run


def _confirm(words: int, similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        percent = round(100 * similarity)
        for rows, left, right in text_blocks(batches, "text_a", "text_b"):
            regs = [np.frombuffer(b"".join(rows.column(c).to_pylist()), "<u2").reshape(-1, REGISTERS) for c in ("sketch_a", "sketch_b")]
            sizes = [rows.column(c).to_numpy().astype(float) for c in ("n_a", "n_b")]
            likely = estimated_similarity(*regs, *sizes) >= similarity - MARGIN
            likely |= np.minimum(*sizes) < REGISTERS
            likely &= 100 * np.minimum(*sizes) >= percent * np.maximum(*sizes)
            at = np.flatnonzero(likely)
            a, b = shingle_sets([left[i] for i in at], words), shingle_sets([right[i] for i in at], words)
            common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(a, b)], np.int64)
            union = np.array([len(x) + len(y) for x, y in zip(a, b)], np.int64) - common
            yield rows.select(["a", "b"]).take(pa.array(at[100 * common >= percent * union]))
    return run


def _shingles(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches, "text"):
            sets = shingle_sets(texts, words)
            row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
            yield pa.RecordBatch.from_arrays([*(rows.column(c).take(pa.array(row)) for c in ("id", "part", "n")), pa.array(np.concatenate(sets).view(np.int64))], ["id", "part", "n", "shingle"])
    return run


def pairs_by_rare_shingles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """All pairs (a, b) from different parts that can have so similar sets.

    docs: id, part, n (size of its set) and text. Each set is put in order from the rarest shingle. If
    two sets have c shingles in common, the first of these has at least c - 1 behind
    it in both, so it stands near the front. Within a shingle, the part with the most documents is
    only compared with the others, never with itself.
    """
    kind = docs.schema["id"].dataType.simpleString()
    shingles = stage_table(docs.select("id", "part", "n", "text").mapInArrow(_shingles(words), f"id {kind}, part {kind}, n long, shingle long"), "shingles")
    spread = shingles.groupBy("shingle").agg(F.count("*").alias("documents"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("documents", "shingle")) - 1
    front = shingles.join(spread, "shingle").withColumn("place", place).filter(f"100 * place <= {100 - percent} * n and documents > 1")
    front = stage_table(front.select("shingle", "id", "part", "n", "place"), "rare_shingles")

    parts = front.groupBy("shingle", "part").agg(F.count("*").alias("size")).groupBy("shingle").agg(F.max_by("part", F.struct("size", "part")).alias("main"), F.count("*").alias("parts"))
    one = front.join(parts.filter("parts > 1"), "shingle").filter("part <> main").select("shingle", *(F.col(c).alias(f"{c}_a") for c in ("id", "part", "n", "place")))
    two = front.select("shingle", *(F.col(c).alias(f"{c}_b") for c in ("id", "part", "n", "place")))
    common = F.ceil(percent * (F.col("n_a") + F.col("n_b")) / (100 + percent))  # shingles in common that the similarity asks for
    near = (F.col("part_a") != F.col("part_b")) & (F.col("n_a") - F.col("place_a") >= common) & (F.col("n_b") - F.col("place_b") >= common)
    return one.join(two, "shingle").filter(near).select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, similarity: float = 0.8) -> DataFrame:
    """The class of near copies that each document belongs to.

    Words are compared without regard to the case of A-Z. A document's set holds its
    distinct sequences of `words` words, or its whole word sequence if it has fewer.
    Two documents are linked if their sets' Jaccard similarity is at least `similarity`
    (in whole hundredths).

    Returns one row for each row of docs: id_col, n_shingles (size of its set),
    component_id (smallest id reachable over links, its own included) and kept (true
    where that is its own id). A null or empty text has an empty set and is linked with
    nothing. Rows that share an id belong to one component. A row without an id is kept,
    with a null component_id. An empty table gives an empty result. Other columns of docs
    are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketched = stage_table(rows.mapInArrow(_sketches(words), f"id {kind}, n_shingles long, content binary, sketch binary"), "sketches")
    sets = sketched.filter("n_shingles > 0 and id is not null")
    # Documents with equal sets are one node, named by their smallest id.
    nodes = stage_table(sets.groupBy("content").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")), "sketch_nodes")

    width = 2 * BAND
    bands = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), lambda i: F.xxhash64(i, F.substring("sketch", i * width + 1, F.lit(width))))
    keys = nodes.select("id", F.explode(bands).alias("band"))
    shared = keys.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    members = stage_table(keys.join(shared, "band").select("band", "id", "size"), "band_members")
    texts = rows.join(members.select("id").distinct().hint("merge"), "id", "left_semi")
    texts = stage_table(nodes.join(texts, "id").select("id", "n", "sketch", "text"), "band_texts")

    def confirmed(pairs: DataFrame) -> DataFrame:
        side = lambda x: texts.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}"), F.col("text").alias(f"text_{x}"))
        return pairs.distinct().join(side("a"), "a").join(side("b"), "b").mapInArrow(_confirm(words, similarity), f"a {kind}, b {kind}")

    ordered = lambda a, b: (F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    parts, apart = None, members
    for turn in range(DRAWS + 1):
        if turn < DRAWS:
            drawn = apart.groupBy("band").agg(F.min(F.struct(F.xxhash64("id", "band", F.lit(turn)), "id"))["id"].alias("other"))
            pairs = apart.join(drawn, "band").filter("id <> other").select(*ordered("id", "other"))
        else:
            pairs = pairs_by_rare_shingles(texts.join(apart.select("id", "part").distinct(), "id"), words, round(100 * similarity))
        links = confirmed(pairs)
        if parts is not None:
            links = links.unionByName(parts.select(F.col("node").alias("a"), F.col("component").alias("b")))
        parts = connected_components(links)
        if turn < DRAWS:
            placed = members.filter("size > 2").join(parts, members["id"] == parts["node"], "left").select("band", "id", "size", F.coalesce("component", "id").alias("part"))
            several = placed.groupBy("band").agg(F.min("part").alias("p"), F.max("part").alias("q")).filter("p < q")
            apart = stage_table(placed.join(several.select("band"), "band", "left_semi"), "band_members_apart")
            if apart.isEmpty():
                break

    owners = nodes.join(parts, nodes["id"] == parts["node"], "left").select("content", F.coalesce("component", "id").alias("component_id"))
    out = sketched.join(owners, "content", "left")
    component = F.when(F.col("n_shingles") > 0, F.when(F.col("id").isNotNull(), F.col("component_id"))).otherwise(F.col("id"))
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, similarity: float = 0.8) -> DataFrame:
    """docs with one document of each class of near copies: the one with the smallest id.

    Of rows that share an id, one stays. Rows without an id all stay. Columns and their order do not change.
    """
    extra = near_duplicates(docs, id_col, text_col, words, similarity).filter(~F.col("kept")).select(id_col).distinct()
    named = docs.filter(F.col(id_col).isNotNull()).join(extra, id_col, "left_anti").dropDuplicates([id_col])
    return named.select(docs.columns).unionByName(docs.filter(F.col(id_col).isNull()))


def document_classes(spark, data_dir: str) -> DataFrame:
    """Near-copy class of every row of `documents`, on shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4)
