import hashlib
import random
from collections import defaultdict

from eventlens.llm.prefix_tree import prefix_tree


def brute_force(turns, ids=()):
    """Nodes by (smallest conversation, depth), from every beginning of every conversation."""
    talks = {c: [] for c in ids}
    for c, turn, role, text in turns:
        talks.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(rows)) for c, rows in talks.items()}
    members = defaultdict(list)
    for c in sorted(talks):
        for d in range(len(talks[c]) + 1):
            members[talks[c][:d]].append(c)
    nodes = {}
    for node, through in members.items():
        below = [m for m in members if m[:len(node)] == node]
        ends = ",".join(str(c) for c in through if talks[c] == node)
        nodes[through[0], len(node)] = (
            members[node[:-1]][0] if node else None, len(through), sum(len(m) == len(node) + 1 for m in below),
            sum(not any(len(o) == len(m) + 1 and o[:-1] == m for o in below) for m in below),
            sum((len(members[m]) - 1) * len(m[-1][1].split()) for m in below if m), hashlib.sha256(ends.encode()).hexdigest())
    return nodes


def tree(spark, turns, ids=None):
    rows = spark.createDataFrame([(*t, "clash") for t in turns], "conv_id long, turn long, role string, text string, place string")
    named = spark.createDataFrame([(i,) for i in ids], "conv_id long") if ids is not None else None
    found = prefix_tree(rows, named).collect()
    nodes = {(r.conv_id, r.depth): tuple(r[2:]) for r in found}
    assert len(nodes) == len(found)
    return nodes


def test_tree_equals_brute_force(spark):
    draw = random.Random(4)
    # Made-up turns of a few words each, so that many conversations begin alike and some run over several blocks.
    turns = [(c * 977, t, draw.choice(["user", "user", None]), draw.choice(["a b c", "a b c", "a b c", "d e", ""]) if t % 5 else "go on")
             for c in range(60) for t in range(draw.choice([1, 2, 8, 9, 17, 30]))]
    copies = [(c + 1, *rest) for c, *rest in turns if c % 3 == 0]
    assert tree(spark, turns + copies) == brute_force(turns + copies)


def test_ties_nulls_and_conversations_without_turns(spark):
    turns = [(5, None, "user", "first"), (5, 1, "b", "x"), (5, 1, "a", "y"), (5, 1, "a", "y"), (6, 3, "user", "first"), (6, 5000, "a", "y"), (7, -9, None, None), (8, 1, "", "")]
    ids = [3, 5, 6, 9]
    assert tree(spark, turns, ids) == brute_force(turns, ids)
    assert tree(spark, [], [2, 4]) == brute_force([], [2, 4])
    assert tree(spark, []) == {}
