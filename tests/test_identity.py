import random
from datetime import datetime, timedelta

from eventlens.operators.identity import dashboard_rollup, identity_conflicts, identity_map, resolve_identity

START = datetime(2026, 3, 10)
EVENT = "source string, line long, tenant_id string, anonymous_id string, user_id string, type string, received_at timestamp"


def history(seed):
    """Made-up events of a few visitors, many of them at the same time."""
    draw, rows = random.Random(seed), []
    for line in range(400):
        at = START + timedelta(minutes=draw.randrange(0, 600, 7)) if draw.random() < 0.97 else None
        kind = draw.choice(["identify", "click", "click"])
        rows.append(("f", line, draw.choice(["t", "t", "s", None]), draw.choice(["a", "b", "c", None]), draw.choice(["u", "v", "w"]) if kind == "identify" or draw.random() < 0.1 else None, kind, at))
    return rows


def brute_force(rows, backfill):
    known = {}
    for source, line, tenant, visitor, user, kind, at in rows:
        if kind == "identify" and None not in (tenant, visitor, user, at):
            known.setdefault((tenant, visitor), []).append((at, source, line, user))
    out = set()
    for source, line, tenant, visitor, user, _, at in rows:
        if tenant is None or visitor is None:
            continue
        seen = sorted(known.get((tenant, visitor), []))
        until = [k for k in seen if at is not None and k[0] <= at]
        if user is not None:
            found = user, "event"
        elif until:
            found = until[-1][3], "map"
        else:
            found = (seen[0][3], "backfill") if backfill and seen and at is not None else (None, None)
        out.add((source, line, *found))
    return out


def test_each_event_takes_the_user_of_its_time(spark):
    for backfill in (False, True):
        rows = history(int(backfill))
        events = spark.createDataFrame(rows, EVENT)
        found = resolve_identity(events, identity_map(events), backfill).collect()
        want = brute_force(rows, backfill)
        assert len(found) == len(want) and {(r.source, r.line, r.resolved_user, r.resolved_by) for r in found} == want


def test_map_and_conflicts_of_a_shared_device(spark):
    at = lambda minute: START + timedelta(minutes=minute)
    rows = [("f", 1, "t", "a", "u", "identify", at(0)), ("f", 2, "t", "a", "u", "identify", at(1)), ("f", 3, "t", "a", "v", "identify", at(2)),
            ("f", 4, "t", "a", "w", "identify", at(2)), ("f", 5, "t", "b", "u", "identify", at(3)), ("f", 6, "t", "b", "v", "click", at(4))]
    identities = identity_map(spark.createDataFrame(rows, EVENT))
    assert sorted((r.anonymous_id, r.user_id, r.valid_from, r.valid_to, r.first_line) for r in identities.collect() if r.valid_to) == [
        ("a", "u", at(0), at(2), 1), ("a", "v", at(2), at(2), 3)]
    assert identities.count() == 4
    conflict, = identity_conflicts(identities).collect()
    assert (conflict.anonymous_id, conflict.users, conflict.runs, conflict.simultaneous, conflict.first_change) == ("a", ["u", "v", "w"], 3, True, at(2))


def test_approximate_visitors_keep_small_sketches(spark):
    rows = spark.range(3000).selectExpr("'t' AS tenant_id", "TIMESTAMP '2026-03-01 00:00:00' AS received_at", "'click' AS type", "concat('a', id % 1500) AS anonymous_id")
    result = dashboard_rollup(rows, approx=True)
    assert "approx_count_distinct" not in result._jdf.queryExecution().optimizedPlan().toString()  # its buffer has the full size for every group
    assert all(r.events == 3000 and abs(r.visitors - 1500) < 75 for r in result.collect()) and result.count() == 2
