from eventlens.llm.secrets import find_secrets

# All credentials here are made up for the test.
KEY, RANDOM = "AKIA" + "ABCD1234" * 2, "aB3" * 13 + "x"


def test_weak_parts_count_only_together(spark):
    texts = [f"é {KEY} and {RANDOM}", f"only {RANDOM}", "Password: 'abcdefgh' token=short", None, "", f"{KEY} {'x ' * 300}{RANDOM}", f"{'ab' * 16} {'0' * 31}"]
    rows = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in rows}
    assert got == {0: [("access", 2, 22), ("random", 27, 67)], 1: [], 2: [("assign", 0, 19)], 3: [], 4: [], 5: [("access", 0, 20)], 6: [("hex", 0, 32)]}
