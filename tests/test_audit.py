import random

from conftest import lines_df
from eventlens.operators import audit as A
from eventlens.operators.parse import events


def test_duplicates_by_tenant_and_global(spark):
    texts = [
        '{"event_id": "e1", "tenant_id": "a"}', '{"event_id": "e1", "tenant_id": "a"}',
        '{"event_id": "e1", "tenant_id": "b"}', '{"event_id": " e2", "tenant_id": "a"}',
        '{"event_id": "e2", "tenant_id": "a"}', '{"event_id": null, "tenant_id": "a"}',
        '{"event_id": null, "tenant_id": "a"}', '{"event_id": "e3"}', '{"event_id": "e3"}',
    ]
    ev = events(lines_df(spark, texts))
    t = {(r["tenant_id"], r["event_id"]): (r["line"], r["copies"]) for r in A.duplicate_groups(ev, "tenant").collect()}
    assert t == {("a", "e1"): (1, 2), ("a", "e2"): (4, 2), (None, "e3"): (8, 2)}
    g = {r["event_id"]: (r["line"], r["copies"]) for r in A.duplicate_groups(ev, "global").collect()}
    assert g == {"e1": (1, 3), "e2": (4, 2), "e3": (8, 2)}


def test_bursts_match_brute_force(spark):
    rng = random.Random(3)
    texts, views = [], {}
    for i in range(300):
        visitor = rng.choice(["v1", "v2", "v3", "v4"])
        ms = rng.randint(0, 20_000) if visitor != "v4" else rng.randint(0, 2_000_000)
        typ = rng.choice(["page_view", "page_view", "click"])
        ts = f"2026-03-10T00:00:{ms // 1000:02d}.{ms % 1000:03d}000Z" if ms < 60_000 else \
            f"2026-03-10T00:{ms // 60_000:02d}:{(ms // 1000) % 60:02d}.{ms % 1000:03d}Z"
        texts.append(f'{{"event_id": "e{i}", "tenant_id": "t", "anonymous_id": "{visitor}", "type": "{typ}", "ts": "{ts}"}}')
        if typ == "page_view":
            views.setdefault(visitor, []).append(ms)
    want = set()
    for visitor, times in views.items():
        times.sort()
        if any(sum(1 for u in times if t <= u <= t + 1000) > 3 for t in times):
            want.add(visitor)
    got = {r["anonymous_id"] for r in A.bot_bursts(events(lines_df(spark, texts))).collect()}
    assert got == want
