import hashlib
import re

import numpy as np
import pytest

from eventlens.llm.fill_in_middle import SLICE, _cut_texts, fill_in_middle, restore_text
from pyspark.sql import functions as F


def expected(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    draw = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(d % (len(units) + 1) for d in draw[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draw[2] % 100 >= 90:
        return len(units), "plain", text
    if draw[3] % 100 < 20:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_those_cut_one_by_one(spark):
    samples = ["", None, "a", "Über den Fluß\n\n", "x<P>y", "< P><<S", "日本語 text 🙂🙂", "one two  three, four", "\x00\n"]
    rows = [(i, samples[i % len(samples)], "clash") for i in range(300)] + [(7, samples[7], "clash")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    found = fill_in_middle(docs).withColumn("restored", restore_text(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert (r.n, r.form, r.output) == expected(r.doc.doc_id, r.doc.text)
        assert r.restored == (r.doc.text or "") and r.doc.form == "clash"
        assert (r.prefix is None) == (r.form == "plain")
    assert fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["ab ü, " * (SLICE // 3), "a" * (2 * SLICE + 5) + " b", "é" * SLICE, " " + "x" * SLICE])
def test_long_texts_are_cut_in_slices(text):
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    for draws in ([0, 0], [len(units), 1], [10**9 + 7, 3 * 10**9]):
        a, b = sorted(d % (len(units) + 1) for d in draws)
        n, parts = _cut_texts([text.encode()], np.array([draws]))
        assert n == [len(units)]
        assert [p.decode() for p in parts[0]] == ["".join(units[:a]), "".join(units[a:b]), "".join(units[b:])]


def test_markers_that_could_be_confused_are_refused(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    for markers in (("", "<S>", "<M>"), ("<P>", "<P>", "<M>"), ("aba", "<S>", "<M>"), ("<<P>>", "<P>", "<M>")):
        with pytest.raises(ValueError):
            fill_in_middle(docs, markers=markers)
