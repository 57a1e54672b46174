"""Reconciliation, dashboards, routes and profiles on hand-worked rows. All events are made up."""

import json
from datetime import datetime, timedelta

import pytest

from conftest import lines_df
from eventlens.operators import clean as C
from eventlens.operators import identity as I
from eventlens.operators import recovery as RC
from eventlens.operators.parse import events, parse_lines

START = datetime(2026, 3, 10, 10)
at = lambda minutes: START + timedelta(minutes=minutes)


def event(event_id, minutes=0, ahead_s=0, **more):
    received = at(minutes)
    return json.dumps({"event_id": event_id, "tenant_id": "t", "anonymous_id": "v", "type": "click", "received_at": received.isoformat() + "Z",
                       "ts": (received + timedelta(seconds=ahead_s)).isoformat() + "Z", **more})


def test_canonical_fields_come_from_aliases(spark):
    lines = lines_df(spark, ['{"eventId": " e ", "tenantId": "t", "eventType": "Page_View", "timestamp": "2026-03-10T12:00:00+02:00", "props": {"pathname": "/p"}}', "[1]", "null"])
    row, = C.canonicalise(parse_lines(lines)).collect()
    assert (row.event_id, row.tenant_id, row.type, row.ts, row.path, row.user_id) == ("e", "t", "Page_View", START, "/p", None)


def test_first_matching_route_wins(spark):
    lines = lines_df(spark, [
        event("a"), event("a", 1), event("b", tenant_id=None), event("c", ahead_s=6), event("d", ahead_s=5), event(None, type="privacy_request"), "{oops", "",
        event("c", 2), event("e", ahead_s=-3600)])
    routes = lambda **more: {r.line: r.route for r in C.route_events(parse_lines(lines), **more).collect()}
    want = {1: "accepted", 2: "quarantine", 3: "rejected", 4: "rejected", 5: "accepted", 6: "privacy", 7: "quarantine", 9: "accepted", 10: "accepted"}
    assert routes() == want and routes(stale_tolerance_s=3599) == {**want, 10: "review"}


def test_bot_score_weighs_signatures_and_bursts(spark):
    view = lambda i, visitor: event(f"{visitor}{i}", anonymous_id=visitor, type="page_view")
    lines = [view(i, "burst") for i in range(4)] + [view(i, "calm") for i in range(3)] + [event("x", anonymous_id="calm", user_agent="Googlebot/2.1"), event("y", anonymous_id=None)]
    scores = {r.anonymous_id: (r.events, r.signature_events, r.burst, r.score) for r in C.bot_score(events(lines_df(spark, lines)), 1.5, 4.0).collect()}
    assert scores == {"burst": (4, 0, True, 4.0), "calm": (4, 1, False, 1.5)}


def test_stage_counts_show_losses(spark):
    raw = spark.createDataFrame([("s", i, "t", at(i), i == 4) for i in range(5)] + [("s", 9, None, at(0), False)], "source string, line long, tenant_id string, received_at timestamp, is_copy boolean")
    cleaned = spark.createDataFrame([("s", i, "t", at(i), "rejected" if i == 0 else "accepted") for i in range(5)], "source string, line long, tenant_id string, received_at timestamp, route string")
    stored = spark.createDataFrame([("t", "a", at(0)), ("t", "a", at(5)), ("t", "b", at(0)), ("u", "a", at(0))], "tenant_id string, event_id string, received_at timestamp")
    rows = {r.tenant_id: tuple(r)[2:] for r in RC.reconcile_counts(raw, cleaned, stored).collect()}
    assert rows == {"t": (4, 3, 2, 1, pytest.approx(1 / 3)), "u": (0, 0, 1, -1, None)}


def test_event_sets_are_labelled(spark):
    schema = "tenant_id string, event_id string, type string, anonymous_id string, user_id string"
    accepted = spark.createDataFrame([("t", "same", "click", None, "u"), ("t", "gone", "click", "v", "u"), ("t", "other", "click", "v", None)], schema)
    stored = spark.createDataFrame([("t", "same", "click", None, "u")] * 2 + [("t", "other", "custom", "v", "u"), ("t", "more", "click", "v", "u")], schema)
    rows = {r.event_id: tuple(r)[2:] for r in RC.reconcile_events(accepted, stored).collect()}
    assert rows == {"same": ("matched", 1, 2, []), "gone": ("missing", 1, 0, []), "other": ("changed", 1, 1, ["type", "user_id"]), "more": ("extra", 0, 1, [])}


def test_dashboard_counts_visitors_once_in_totals(spark):
    rows = [("t", "v", "click", at(0)), ("t", "v", "scroll", at(59)), ("t", "w", "click", at(1)), ("t", None, "click", at(1)), ("t", "v", "click", at(60))]
    accepted = spark.createDataFrame(rows, "tenant_id string, anonymous_id string, type string, received_at timestamp")
    want = {(0, "click"): (3, 2), (0, "scroll"): (1, 1), (0, None): (4, 2), (60, "click"): (1, 1), (60, None): (1, 1)}
    for approx in (False, True):
        found = I.dashboard_rollup(accepted, "hour", approx).collect()
        assert {((r.bucket - START).seconds // 60, r.type): (r.events, r.visitors) for r in found} == want


def test_recent_behaviour_stops_at_the_horizon(spark):
    lines = [event("a", 0, properties={"path": "/old"}), event("b", 1, properties={"path": "/x"}, user_id="u"), event("b", 2), event("c", 60, type="Scroll"), event("d", 61, properties={"path": "/new"})]
    canonical = C.keep_first(C.canonicalise(parse_lines(lines_df(spark, lines))))
    row, = I.recent_behaviour(canonical, at(60), "1 hour").collect()
    assert tuple(row) == ("t", "v", 2, {"click": 1, "Scroll": 1}, at(60), "/x", "u")
