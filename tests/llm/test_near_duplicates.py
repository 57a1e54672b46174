import random

from eventlens.llm.near_duplicates import drop_near_duplicates, near_duplicates


def shingles(text, n):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} if words else set()


def components(rows, n, percent):
    sets, root = {i: shingles(t, n) for i, t in rows}, {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in sets}


def edited_copies(n, seed=3):
    """Copies of one invented text with 0 to 16 words changed: many pairs lie close to the threshold."""
    draw = random.Random(seed)
    base = [f"w{draw.randrange(5000)}" for _ in range(160)]
    rows = []
    for i in range(n):
        words = list(base)
        for at in draw.sample(range(160), draw.randrange(17)):
            words[at] = f"x{draw.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    return rows


def test_classes_match_brute_force(spark):
    rows = edited_copies(150) + [(1000, None), (1001, ""), (1002, "two words"), (1003, "TWO words"), (1004, " \n "), (1005, "word " * 3000), (1006, "word " * 50)]
    got = {r[0]: (r[1], r[2]) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=4).collect()}
    assert got == components(rows, 4, 80)
    assert len({c for _, c in got.values()}) > 10


def test_short_texts_with_one_more_word_are_linked(spark):
    rows = []
    for i in range(0, 6000, 2):
        text = " ".join(f"w{i}x{k}" for k in range(7))
        rows += [(i, text), (i + 1, f"{text} more")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=4).collect()
    assert [r.doc_id for r in got if r.component_id != r.doc_id // 2 * 2] == []


def test_one_document_of_each_class_stays(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(5, text, 1), (3, text.upper(), 2), (None, text, 3), (9, None, 4), (3, text, 5)], "doc_id long, text string, band int")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 9]
    assert drop_near_duplicates(docs.limit(0)).count() == 0
