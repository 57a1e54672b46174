import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from eventlens.llm.packing import fillings, pack_documents, plan_sequences
from eventlens.llm.token_store import read_tokens, write_tokens
from eventlens.llm.tokens import default_tokenizer

TEXTS = ["Hello  world, it's\n\n fine.", None, "", "é　ñ 12x ab-cd " * 700, "a", "the end\n", "x" * 50]


def encoded():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4").tobytes() for t in TEXTS]


def test_store_and_sequences_hold_all_ids(spark, tmp_path):
    docs, want = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string"), encoded()
    for unit in ("bit", "byte"):
        path = os.path.join(tmp_path, unit)
        write_tokens(docs, path, unit=unit)
        rows = sorted(read_tokens(spark, path, unit=unit).collect())
        assert [bytes(r.ids) for r in rows] == want
        assert [r.ids_crc32 for r in rows] == [zlib.crc32(w) for w in want]
        assert [r.start for r in rows] == [sum(len(w) // 4 for w in want[:i]) for i in range(len(want))]

    pieces = sorted(pack_documents(docs, with_ids=True).collect(), key=lambda r: (r.doc_id, r.piece))
    assert [b"".join(bytes(p.ids) for p in pieces if p.doc_id == i) for i in range(len(want))] == want
    ends = {}
    for p in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 2048


def test_short_documents_fill_sequences(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "IF(id % 2 = 0, '', NULL) AS text")
    places = {(r.sequence_id, r.offset) for r in pack_documents(docs).collect()}
    assert len(places) == 5000 and {s for s, _ in places} == {0, 1, 2}

    counts = {1: 5000, 2: 300, 3: 4000, 5: 2500, 1500: 4}
    assert sum(times for times, _ in plan_sequences(counts)) == -(-sum(x * n for x, n in counts.items()) // 2048)
    assert fillings(10, {4: 1, 3: 1, 1: 9}, steps=1) == [(4, 3, 1, 1, 1)]
