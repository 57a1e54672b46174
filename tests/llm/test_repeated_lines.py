import random
from collections import defaultdict

from eventlens.llm.repeated_lines import LineRuns, drop_repeated_lines

LONG = "This line is long enough to be judged by all."
BLANKS = " \t\n\x0b\f\r"


def expected(rows, seen=()):
    """Texts left of rows (id, text), judged together with the rows seen before."""
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANKS))
    holders = defaultdict(set)
    for i, text in [*seen, *rows]:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    common = {k: max(ids) for k, ids in holders.items() if len(k) >= 40 and len(ids) >= 5}
    return {i: "\n".join(line for line in (text or "").split("\n") if common.get(key(line), i) == i) for i, text in rows}


def made_up(ids, seed):
    """Documents of lines made up for the test; some lines stand in many of them, in other cases and with blanks."""
    rng = random.Random(seed)
    lines = [f"{'é' if n % 3 else 'Q'} shared line number {n} with enough characters" for n in range(12)] + ["short", "", " "]
    return [(i, None if i % 17 == 0 else "\n".join(rng.choice((str.upper, str, "\t{} ".format))(rng.choice(lines[:1 + i % 15])) if rng.random() < 0.6 else f"own {i}" for _ in range(rng.randrange(9)))) for i in ids]


def left(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_shared_lines_stay_in_the_last_document(spark):
    rows = [(i, f" {LONG.upper()}\t\nown {i}\n", "en") for i in range(4)] + [(9, f"{LONG}\nshort\n{LONG}", None), (5, None, None), (6, "", None), (None, LONG, None)]
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped, r._row) for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, _row string")).collect()}
    want = {i: (f"own {i}\n", 3, 1, "en") for i in range(4)} | {9: (rows[4][1], 3, 0, None), 5: ("", 1, 0, None), 6: ("", 1, 0, None), None: ("", 1, 1, None)}
    assert got == want


def test_equals_brute_force(spark):
    rows = made_up(range(150), 1)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert left(drop_repeated_lines(docs)) == expected(rows)
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_later_batches_are_judged_against_kept_runs(spark, tmp_path):
    seen = []
    for n in range(5):  # the fourth batch compacts the first level
        rows = made_up(range(n, 100, 5), n)
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        want = expected(rows, seen)
        assert left(drop_repeated_lines(docs, runs=LineRuns(spark, str(tmp_path)), batch=f"day {n}")) == want
        seen += rows
    again = drop_repeated_lines(docs, runs=LineRuns(spark, str(tmp_path)), batch="day 4")  # delivered twice
    assert left(again) == want
    assert [len(level) for level in LineRuns(spark, str(tmp_path)).levels] == [1, 1]
