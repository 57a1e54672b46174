"""Token ids of a corpus on disk: bit planes or byte planes of fixed-size blocks, compressed one by one.

The store is a Parquet table, so it is written with Spark's commit rules to any file
system. One row is a chunk of whole documents in ascending order of their ids:

    shard, chunk    place in the order: chunks of one shard follow each other, then the next shard
    start, n_ids    ids of the shard before this chunk, and in it
    doc_ids         the documents' ids (their own type), and
    lengths         how many token ids each has, the end id included
    planes          for every block of 65,536 ids, its planes from the lowest up, each a zstandard
                    frame; a plane of zeros only is empty. The last block may be shorter.

All columns but `planes` are the index: read alone they tell where every document stands.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.tokens import END, default_tokenizer, encoder
from eventlens.llm.words import text_blocks
from eventlens.session import work_path

BLOCK = 1 << 16  # ids in a block
CHUNK = 1 << 18  # a chunk is closed at this many ids; its last document is never cut
_PLANES = {"bit": 32, "byte": 4}


def to_planes(ids: np.ndarray, unit: str) -> list[bytes]:
    """Planes of one block of 32-bit ids: all lowest bits (or bytes) together, then the next."""
    octets = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    planes = np.packbits(np.unpackbits(octets, axis=1, bitorder="little").T, axis=1) if unit == "bit" else np.ascontiguousarray(octets.T)
    pack = zstandard.ZstdCompressor(level=3)
    return [pack.compress(p.tobytes()) if p.any() else b"" for p in planes]


def from_planes(planes: list[bytes], n: int, unit: str) -> np.ndarray:
    """The n ids of a block."""
    width = (n + 7) // 8 if unit == "bit" else n
    unpack = zstandard.ZstdDecompressor()
    rows = np.stack([np.frombuffer(unpack.decompress(p), np.uint8) if p else np.zeros(width, np.uint8) for p in planes])
    octets = np.packbits(np.unpackbits(rows, axis=1, count=n).T, axis=1, bitorder="little") if unit == "bit" else np.ascontiguousarray(rows.T)
    return octets.reshape(-1).view("<u4")


def _write_chunks(tokenizer: str, unit: str, id_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, chunk, start = TaskContext.get().partitionId(), 0, 0
        docs, lengths, waiting = [], [], []

        def close() -> pa.RecordBatch:
            nonlocal chunk, start, docs, lengths, waiting
            ids = np.frombuffer(b"".join(waiting), "<u4")
            planes = [p for i in range(0, len(ids), BLOCK) for p in to_planes(ids[i:i + BLOCK], unit)]
            row = pa.RecordBatch.from_arrays([
                pa.array([shard], pa.int32()), pa.array([chunk], pa.int32()), pa.array([start], pa.int64()), pa.array([len(ids)], pa.int64()),
                pa.array([docs], pa.list_(id_type)), pa.array([lengths], pa.list_(pa.int64())), pa.array([planes], pa.list_(pa.binary()))],
                ["shard", "chunk", "start", "n_ids", "doc_ids", "lengths", "planes"])
            chunk, start, docs, lengths, waiting = chunk + 1, start + len(ids), [], [], []
            return row

        for rows, texts in text_blocks(batches, "text", limit=1 << 20):
            for doc, ids in zip(rows.column("id").to_pylist(), encoder(tokenizer).encode([t.decode() for t in texts])):
                docs.append(doc)
                lengths.append(len(ids) // 4 + 1)
                waiting.append(ids + END.to_bytes(4, "little"))
                if sum(lengths[-1:]) >= CHUNK or len(docs) % 64 == 0 and sum(lengths) >= CHUNK:
                    yield close()
        if docs:
            yield close()
    return run


def _read_chunks(unit: str, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i].as_py() for name in ("shard", "start", "n_ids", "lengths", "planes")}
                per, n = _PLANES[unit], row["n_ids"]
                blocks = [from_planes(row["planes"][b * per:(b + 1) * per], min(BLOCK, n - b * BLOCK), unit) for b in range((n + BLOCK - 1) // BLOCK)]
                data, ends = np.concatenate(blocks).tobytes(), np.cumsum(row["lengths"])
                parts = [data[4 * (e - length):4 * e] for e, length in zip(ends, row["lengths"])]
                columns = {"id": batch.column("doc_ids")[i].values, "shard": pa.array([row["shard"]] * len(parts), pa.int32()),
                           "start": pa.array(row["start"] + ends - row["lengths"], pa.int64()), "n_tokens": pa.array(row["lengths"], pa.int64()),
                           "ids_crc32": pa.array([zlib.crc32(p) for p in parts], pa.int64())}
                if with_ids:
                    columns["ids"] = pa.array(parts, pa.binary())
                yield pa.RecordBatch.from_pydict(columns)
    return run


def write_tokens(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None, unit: str = "byte") -> None:
    """Encode every text and write the ids to a new store at `path`, in ascending order of id_col.

    tokenizer is a file of the tokenizers library that every executor can open (default: the
    byte-level BPE file in TOKENIZER_DIR). unit is "bit" or "byte". A null text counts as
    empty and has the end id only; null ids come first; rows that share an id are all
    written, in no set order; an empty table gives an empty store.
    """
    id_type = pa.array([], _arrow_type(docs, id_col)).type
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    chunks = rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(
        _write_chunks(tokenizer or default_tokenizer(), unit, id_type),
        f"shard int, chunk int, start long, n_ids long, doc_ids array<{kind}>, lengths array<long>, planes array<binary>")
    chunks.write.option("compression", "none").parquet(path)


def _arrow_type(docs: DataFrame, column: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(docs.schema[column].dataType)


def read_tokens(spark: SparkSession, path: str, unit: str = "byte", with_ids: bool = True) -> DataFrame:
    """Documents of a store: id, start (ids of all documents before it), n_tokens, ids_crc32 and ids.

    ids holds little-endian unsigned 32-bit integers, ids_crc32 is their checksum. Each chunk
    is read by itself, so any part of a store can be read alone.
    """
    stored = spark.read.parquet(path)
    kind = stored.schema["doc_ids"].dataType.elementType.simpleString()
    docs = stored.mapInArrow(_read_chunks(unit, with_ids), f"id {kind}, shard int, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids)
    # One row for each shard: where it begins in the whole store.
    shards = stored.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    shards = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    return docs.join(shards, "shard").select("id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of `documents` to a store, read it back and tell each document's place and checksum."""
    path = work_path(spark, "token_store")
    write_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return read_tokens(spark, path, with_ids=False).withColumnRenamed("id", "doc_id")
