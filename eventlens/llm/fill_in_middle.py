"""Turn texts into fill-in-the-middle examples.

A text is cut at two random places between its units (runs of letters, or single other
characters), and its three parts are put in an order that lets a model learn to write the
middle from both sides. Texts are cut batch by batch as Arrow arrays: units as lists,
flattened with the list each came from, picked by the part they fall into, rebuilt as lists
and joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from eventlens.llm.words import text_blocks

MARKERS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle
SLICE = 1 << 20  # bytes of text cut at once
PARTS = StructType().add("n", LongType()).add("prefix", StringType()).add("middle", StringType()).add("suffix", StringType())

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def _unit_starts(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Places in UTF-8 data where a unit starts; `first` are places where a text does."""
    letter = _LETTER[data]
    starts = (data & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    starts[first[first < len(data)]] = True
    return np.flatnonzero(starts)


def text_units(texts: list[bytes]) -> pa.Array:
    """The units of each text as a list; joined, they are the text."""
    data = b"".join(texts)
    ends = np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))
    starts = _unit_starts(np.frombuffer(data, np.uint8), ends[:-1])
    places = np.append(starts, len(data)).astype(np.int32)
    units = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(places.tobytes()), pa.py_buffer(data)])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, ends).astype(np.int32)), units)


def cut_parts(units: pa.Array, first: np.ndarray, second: np.ndarray) -> list[pa.Array]:
    """Prefix, middle and suffix of each list of units: those before `first`, up to `second`, and the rest."""
    flat, parent = pc.list_flatten(units), pc.list_parent_indices(units)
    ordinal = pc.subtract(pa.array(np.arange(len(flat))), pc.take(units.offsets[:-1], parent))
    first, second = (pc.take(pa.array(cut), parent) for cut in (first, second))
    in_prefix, in_suffix = pc.less(ordinal, first), pc.greater_equal(ordinal, second)
    parts = []
    for role in (in_prefix, pc.invert(pc.or_(in_prefix, in_suffix)), in_suffix):
        owner = pc.filter(parent, role).to_numpy()
        offsets = np.searchsorted(owner, np.arange(len(units) + 1)).astype(np.int32)
        parts.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), pc.filter(flat, role)), b""))
    return parts


def _slices(text: bytes) -> Iterator[bytes]:
    """A long text in slices that end between units, unless one unit is longer than a slice."""
    view, at = np.frombuffer(text, np.uint8), 0
    while at < len(text):
        end = min(len(text), at + SLICE)
        if end < len(text):
            starts = _unit_starts(view[at:end + 1], np.zeros(1, np.int64))
            end = at + int(starts[-1]) if starts[-1] else at + SLICE + _run_length(view, at + SLICE)
        yield text[at:end]
        at = end


def _run_length(view: np.ndarray, at: int) -> int:
    """Length of the letters from `at` on."""
    begin = at
    while at < len(view):
        stop = np.flatnonzero(~_LETTER[view[at:at + SLICE]])
        if len(stop):
            return at + int(stop[0]) - begin
        at += SLICE
    return len(view) - begin


def _cut_texts(texts: list[bytes], draws: np.ndarray) -> tuple[list[int], list[tuple[bytes, bytes, bytes]]]:
    """Number of units and the three parts of each text; two draws for a text tell where it is cut."""
    if len(texts) == 1 and len(texts[0]) > SLICE:
        counts = [len(text_units([s])[0]) for s in _slices(texts[0])]
        n = sum(counts)
        cuts, done, parts = np.sort(draws[0] % (n + 1)), 0, ([], [], [])
        for piece, count in zip(_slices(texts[0]), counts):
            for found, part in zip(parts, cut_parts(text_units([piece]), *(cuts[:, None] - done))):
                found.append(part[0].as_py())
            done += count
        return [n], [tuple(map(b"".join, parts))]
    units = text_units(texts)
    n = pc.list_value_length(units).to_numpy()
    first, second = np.sort(draws % (n[:, None] + 1), axis=1).T
    return n.tolist(), list(zip(*(p.to_pylist() for p in cut_parts(units, first, second))))


@F.arrow_udf(PARTS)
def cut_text(text: pa.Array, draw1: pa.Array, draw2: pa.Array) -> pa.Array:
    """Units, prefix, middle and suffix of a text cut at places that two draws give."""
    batch = pa.RecordBatch.from_arrays([text, draw1, draw2], ["text", "draw1", "draw2"])
    counts, parts = [], []
    for rows, texts in text_blocks([batch], "text", limit=SLICE):
        n, cut = _cut_texts(texts, np.stack([rows.column(c).to_numpy() for c in ("draw1", "draw2")], axis=1))
        counts += n
        parts += cut
    columns = [pa.array([p[i] for p in parts], pa.binary()).cast(pa.string()) for i in range(3)]
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), *columns], ["n", "prefix", "middle", "suffix"])


def _check_markers(markers: tuple[str, str, str]) -> None:
    """Markers must stand out whatever text is beside them, or the text could not be restored."""
    for i, a in enumerate(markers):
        for j, b in enumerate(markers):
            if not a or i != j and a in b or any(b.endswith(a[:k]) for k in range(1, len(a))):
                raise ValueError(f"marker {a!r} is empty, is part of another or begins like {b!r} ends")


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", changed: int = 90, suffix_first: int = 20,
                   markers: tuple[str, str, str] = MARKERS, seed: int = 1) -> DataFrame:
    """One row for each row of docs: doc (a struct of its columns), n, form, prefix, middle, suffix and output.

    `changed` percent of the texts are cut and reordered; of these, `suffix_first` percent
    start with the suffix (form `spm`), the others with the prefix (`psm`), and the middle comes last. The others
    stay as they are (`plain`, parts null), and so do empty texts and those that hold a
    marker already. A null text counts as empty. n is the number of units. All draws come from
    the hash of the seed and the row's id, so rows with equal ids and texts give equal results.
    """
    _check_markers(markers)
    prefix_mark, suffix_mark, middle_mark = map(F.lit, markers)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i + 1}") for i in range(4)]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"), text.alias("text"), *draws)
    rows = rows.withColumn("cut", cut_text("text", "draw1", "draw2"))
    plain = (F.col("text") == "") | (F.col("draw3") % 100 >= changed)
    for marker in markers:
        plain |= F.contains("text", F.lit(marker))
    form = F.when(plain, "plain").when(F.col("draw4") % 100 < suffix_first, "spm").otherwise("psm")
    rows = rows.withColumn("form", form)
    prefix, middle, suffix = (F.when(F.col("form") != "plain", F.col("cut")[part]).alias(part) for part in ("prefix", "middle", "suffix"))
    output = (F.when(F.col("form") == "plain", F.col("text"))
              .when(F.col("form") == "psm", F.concat(prefix_mark, prefix, suffix_mark, suffix, middle_mark, middle))
              .otherwise(F.concat(suffix_mark, suffix, prefix_mark, prefix, middle_mark, middle)))
    return rows.select("doc", F.col("cut")["n"].alias("n"), "form", prefix, middle, suffix, output.alias("output"))


def restore_text(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that fill_in_middle made an output of."""
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in markers), -1)
    return F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))


def middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of the fill-in-the-middle example of every row of `documents`, and of the text restored from it."""
    rows = fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return rows.select(
        F.col("doc")["doc_id"].alias("doc_id"), "n", "form", F.length("prefix").cast("long").alias("prefix_chars"), F.length("middle").cast("long").alias("middle_chars"),
        digest(F.col("output")).alias("output_sha256"), digest(restore_text(F.col("output"), F.col("form"))).alias("restored_sha256"))
