"""State of burst visitors: page views by client time, each stretch of time an entry of its own."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle, TimerValues

from eventlens.streaming.state import earliest_completion

FLAGGED = "tenant_id string, anonymous_id string, first_flagged_at timestamp"

NO_VIEWS = np.empty((2, 0), np.int64)


class BurstViews(StatefulProcessor):
    """Flags a visitor once `count` page views fall within one span of client time.

    Views are kept in stretches as long as the span, so a new view reads its own stretch and the
    two beside it and rewrites one, however many views the visitor has. Each of these requests is a
    message to the JVM, so none is made for stretches of a visitor without views. A visitor is published when
    first flagged, and again only if a late view reveals an earlier completion; readers keep the
    smallest time. Views that no admissible view can join any more are removed by timer.
    """

    def __init__(self, count: int, span_us: int, horizon_us: int):
        self.count, self.span_us, self.horizon_us = count, span_us, horizon_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.views = handle.getMapState("views", "stretch bigint", "ts_us array<bigint>, recv_us array<bigint>")
        self.flagged = handle.getValueState("flagged", "at_us bigint")

    def _stretch(self, number: int) -> np.ndarray:
        """Client and server times of the views of a stretch."""
        found = self.views.getValue((number,)) if self.views.containsKey((number,)) else ((), ())
        return np.array([found[0], found[1]], np.int64)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        new = np.concatenate([r[["ts_us", "recv_us"]].to_numpy(np.int64).T for r in rows], axis=1)
        new = new[:, new[1] >= timerValues.getCurrentWatermarkInMs() * 1000]
        if not new.size:
            return
        numbers = new[0] // self.span_us
        touched, returning = np.unique(numbers).tolist(), next(iter(self.views.iterator()), None) is not None
        known = {n: self._stretch(n) if returning else NO_VIEWS for n in {n + d for n in touched for d in (-1, 0, 1)}}
        new, starts = new[:, np.argsort(numbers, kind="stable")], np.searchsorted(np.sort(numbers), touched)
        for number, views in zip(touched, np.split(new, starts[1:], axis=1)):
            known[number] = np.concatenate([known[number], views], axis=1)
            self.views.updateValue((number,), tuple(times.tolist() for times in known[number]))
        first = earliest_completion(*np.concatenate([*known.values()], axis=1), self.count, self.span_us, self.horizon_us)
        self.handle.registerTimer(int(new[1].max() + self.horizon_us) // 1000 + 1)
        if first is not None and (not self.flagged.exists() or first < self.flagged.get()[0]):
            self.flagged.update((first,))
            yield pd.DataFrame({"tenant_id": [key[0]], "anonymous_id": [key[1]], "first_flagged_at": [pd.Timestamp(first, unit="us")]})

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        oldest, left = timerValues.getCurrentWatermarkInMs() * 1000 - self.horizon_us, 0
        for (number,), times in list(self.views.iterator()):
            live = [(t, r) for t, r in zip(*times) if r >= oldest]
            left += len(live)
            if not live:
                self.views.removeKey((number,))
            elif len(live) < len(times[0]):
                self.views.updateValue((number,), tuple(map(list, zip(*live))))
        if not left:
            self.flagged.clear()
        return iter([])

    def close(self) -> None:
        pass
