from collections import Counter, defaultdict

from pyspark.sql import functions as F

from eventlens.llm import mixing
from eventlens.llm.mixing import copies_to_mix, cycling_weights, mix_sources


def expected_targets(sizes, weights, most=3):
    """Targets by resharing the excess again and again."""
    total, stopped = sum(sizes.values()), set()
    while True:
        rest = total - sum(most * sizes[s] for s in stopped)
        level = rest / sum(w for s, w in weights.items() if s not in stopped)
        above = {s for s in sizes if s not in stopped and weights[s] * level > most * sizes[s]}
        if not above:
            return {s: most * sizes[s] if s in stopped else weights[s] * level for s in sizes}
        stopped |= above


def test_words_taken_come_near_the_targets(spark):
    rows = [(i, "w " * (i % 7), s) for i, s in enumerate(["a"] * 200 + ["b"] * 40 + ["c"] * 5 + [None] * 30)] + [(900, None, "a"), (901, "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = copies_to_mix(docs, cycling_weights(docs)).collect()
    assert len(got) == len(rows) and all(0 <= r.copies <= 3 for r in got)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
    want = expected_targets(sizes, {"a": 1, "b": 2, "c": 3, None: 1})
    for r in got:
        assert abs(r.target - want[r.source]) < 1e-6
    assert all(abs(taken[s] - want[s]) <= 6 for s in want)


def test_repeated_rows_share_their_copies(spark):
    rows = [(1, "a b c", "x", 0)] * 3 + [(1, "a b c", "y", 1)] * 2 + [(2, "d e", "y", 2), (3, None, None, 3), (None, "f", "x", 4)] + [(i, "g h", "x", i) for i in range(10, 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row int")
    weights = cycling_weights(docs)
    want = Counter()
    for r in copies_to_mix(docs, weights).collect():
        want[r.id, r.source] += r.copies
    got = Counter((r.doc_id, r.source) for r in mix_sources(docs, weights).collect())
    assert got == +want
    assert mix_sources(docs.limit(0), weights).count() == 0


def test_long_documents_spread_over_all_parts(spark, monkeypatch):
    ranked, added_before = [], mixing._added_before
    monkeypatch.setattr(mixing, "_added_before", lambda rows, *keys: ranked.append(rows) or added_before(rows, *keys))
    docs = spark.range(4000).selectExpr("id AS doc_id", "repeat('w ', 1000) AS text", "IF(id < 3000, 'a', 'b') AS source")
    copies_to_mix(docs, cycling_weights(docs, weights=(1, 1)))
    parts = ranked[0].groupBy("source", F.floor(F.col("place") * mixing.PARTS).alias("part")).count().collect()
    assert max(r["count"] for r in parts) < 30


def test_documents_come_as_often_as_their_probability_says(spark):
    """Forty like sources, each wanted at 0.4 times its size, stand for forty draws from one."""
    sizes, draws = [1 + i % 40 for i in range(400)] + [900], 40
    wanted = 0.4 * sum(sizes)
    rows = [(1000 * s + i, "w " * n, f"s{s}") for s in range(draws) for i, n in enumerate(sizes)] + [(-i, "w " * 1000, "rest") for i in range(1, 201)]
    weights = [(f"s{s}", wanted) for s in range(draws)] + [("rest", 200000.0 + draws * (sum(sizes) - wanted))]
    taken, left_out, hits = Counter(), defaultdict(lambda: 900), Counter()
    for r in copies_to_mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), spark.createDataFrame(weights, "source string, weight double")).collect():
        taken[r.source] += r.size * r.copies
        if not r.copies:
            left_out[r.source] = min(left_out[r.source], r.size)
        if r.source != "rest":
            hits[r.size // 10] += r.copies
    assert all(0 <= wanted - taken[f"s{s}"] < left_out[f"s{s}"] for s in range(draws))
    assert hits.pop(90) == draws  # so large that it is certain
    scale = (wanted - 900) / sum(n * n for n in sizes if n < 900)
    for tens in range(4):
        want = sum(scale * n for n in sizes if n // 10 == tens)
        assert abs(hits[tens] / draws - want) < 0.05 * want + 1, (tens, hits[tens] / draws, want)
