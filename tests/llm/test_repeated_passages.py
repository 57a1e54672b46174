import hashlib
import random
import re
from collections import Counter

import pytest

from eventlens.llm.repeated_passages import remove_repeated_passages


def brute_force(texts, window):
    """Number of words, words removed and digest of what is left, for each text."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    windows = [[tuple(w[i:i + window]) for i in range(len(w) - window + 1)] for w in words]
    places = Counter(x for found in windows for x in found)
    out = []
    for w, found in zip(words, windows):
        gone = {i + d for i, x in enumerate(found) if places[x] > 1 for d in range(window)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("window", [5, 12, 35])
def test_passages_equal_those_of_brute_force(spark, window):
    draw = random.Random(window)
    fresh = lambda n: [draw.choice("ab cd ef gh ij Ü é".split()) + str(draw.randrange(400)) for _ in range(n)]
    passages = [fresh(n) for n in (window - 1, window, window + 1, 3 * window, 200)]
    texts = [None, "", "one", " ".join(["la"] * 90), " ".join(fresh(window)), " ".join(fresh(3000) + passages[3])]
    for _ in range(150):
        parts = []
        for _ in range(draw.randrange(1, 4)):
            passage = draw.choice(passages)
            cut = draw.randrange(len(passage)) if draw.random() < 0.3 else 0
            parts += fresh(draw.randrange(60)) + passage[cut:]
        texts.append(draw.choice([" ", "\n", "\t "]).join(parts))
    texts += texts[-3:]  # exact copies
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, start string")
    found = remove_repeated_passages(docs, window=window).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_removed, r.kept_sha256) for r in found] == brute_force(texts, window)
    assert all(hashlib.sha256(r.kept_text.encode()).hexdigest() == r.kept_sha256 for r in found)


def test_repeated_rows_and_empty_tables(spark):
    text = " ".join(str(i) for i in range(40))
    docs = spark.createDataFrame([(None, text), (None, text), (2, None)], "doc_id long, text string")
    assert sorted((r.n_words, r.n_removed) for r in remove_repeated_passages(docs).collect()) == [(0, 0), (40, 40), (40, 40)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0
