"""Per-visitor state functions against brute-force definitions on random small inputs."""

import itertools
import random
from types import SimpleNamespace

import numpy as np
import pandas as pd

from eventlens.streaming.bursts import BurstViews

SPAN = 1_000_000
HOUR = 3_600_000_000
DAY = 24 * HOUR


def brute_completion(ts, recv, count=4, span=SPAN, horizon=DAY):
    best = None
    for combo in itertools.combinations(range(len(ts)), count):
        t = [ts[i] for i in combo]
        r = [recv[i] for i in combo]
        if max(t) - min(t) <= span and max(r) - min(r) <= horizon:
            best = max(r) if best is None else min(best, max(r))
    return best


def brute_last_profile(events, ttl):
    events = sorted(events, key=lambda e: (e["recv_us"], e["key"]))
    start = 0
    for i in range(1, len(events)):
        if events[i]["recv_us"] - events[i - 1]["recv_us"] > ttl:
            start = i
    run = events[start:]
    by_type = {}
    for e in run:
        if e["type"] is not None:
            by_type[e["type"]] = by_type.get(e["type"], 0) + 1
    with_path = [e for e in run if e["path"] is not None]
    return (len(run), by_type, run[0]["recv_us"], run[-1]["recv_us"],
            with_path[-1]["path"] if with_path else None)


class Handle:
    """State of one visitor in plain dictionaries."""

    def __init__(self):
        self.entries, self.value, self.timers, self.rewritten = {}, None, set(), 0

    def getMapState(self, *_):
        return SimpleNamespace(containsKey=self.entries.__contains__, getValue=self.entries.get, updateValue=self.update, removeKey=self.entries.pop,
                               iterator=lambda: iter(self.entries.items()))

    def getValueState(self, *_):
        return SimpleNamespace(exists=lambda: self.value is not None, get=lambda: self.value, update=lambda v: setattr(self, "value", v), clear=lambda: setattr(self, "value", None))

    def registerTimer(self, at):
        self.timers.add(at)

    def update(self, key, value):
        self.entries[key], self.rewritten = value, self.rewritten + 1


def test_burst_views_match_brute_force_in_any_batches():
    rng = random.Random(11)
    for _ in range(150):
        handle, visitor, published = Handle(), BurstViews(4, SPAN, DAY), []
        visitor.init(handle)
        views = [(rng.randint(-SPAN, 4 * SPAN), rng.choice([2 * DAY, 2 * DAY + HOUR, 3 * DAY, 3 * DAY + 1]) + rng.randint(0, 5)) for _ in range(rng.randint(1, 12))]
        for batch in np.array_split(np.array(views), rng.randint(1, 4)):
            rows = pd.DataFrame(batch, columns=["ts_us", "recv_us"])
            handle.rewritten = 0
            for out in visitor.handleInputRows(("t", "v"), iter([rows]), SimpleNamespace(getCurrentWatermarkInMs=lambda: 0)):
                published += (out.first_flagged_at.astype("datetime64[us]").astype("int64")).tolist()
            assert handle.rewritten == len({t // SPAN for t in rows.ts_us})
        assert min(published, default=None) == brute_completion(*zip(*views)) and published == sorted(published, reverse=True)


def test_burst_views_expire_by_timer():
    handle, visitor = Handle(), BurstViews(4, SPAN, DAY)
    visitor.init(handle)
    watermark = lambda us: SimpleNamespace(getCurrentWatermarkInMs=lambda: us // 1000)
    rows = pd.DataFrame({"ts_us": [0, 1, 2, 3, 9 * SPAN], "recv_us": [DAY, DAY, DAY, DAY, 3 * DAY]})
    assert len(list(visitor.handleInputRows(("t", "v"), iter([rows]), watermark(0)))) == 1
    list(visitor.handleExpiredTimer(("t", "v"), watermark(2 * DAY + 1000), None))
    assert list(handle.entries) == [(9,)] and handle.value
    assert max(handle.timers) * 1000 > 4 * DAY
    list(visitor.handleExpiredTimer(("t", "v"), watermark(max(handle.timers) * 1000), None))
    assert not handle.entries and handle.value is None
    assert not list(visitor.handleInputRows(("t", "v"), iter([rows]), watermark(4 * DAY)))


def test_new_visitor_costs_one_request_besides_its_writes():
    handle, visitor = Handle(), BurstViews(4, SPAN, DAY)
    visitor.init(handle)
    visitor.views.containsKey = visitor.views.getValue = None  # fails if a stretch is looked up
    rows = pd.DataFrame({"ts_us": [0, 5 * SPAN, 9 * SPAN], "recv_us": [DAY] * 3})
    assert not list(visitor.handleInputRows(("t", "v"), iter([rows]), SimpleNamespace(getCurrentWatermarkInMs=lambda: 0)))
    assert sorted(handle.entries) == [(0,), (5,), (9,)]
