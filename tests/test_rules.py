from pyspark.sql import functions as F

from conftest import lines_df
from eventlens.config import PHONE_PATTERN, PHONE_SEARCH
from eventlens.functions import pii as P
from eventlens.operators import rules as R
from eventlens.operators.parse import events


def ev(spark, texts):
    return events(lines_df(spark, texts))


def test_missing_required_and_aliases(spark):
    texts = [
        "{}",
        '{"event_id": "e", "type": " ", "received_at": null, "tenantId": null}',
        '{"event_id": 0, "type": false, "received_at": [], "tenant_id": {}}',
    ]
    rows = R.missing_required(ev(spark, texts)).collect()
    got = sorted((r["line"], r["field"]) for r in rows)
    assert got == [(1, "event_id"), (1, "received_at"), (1, "tenant_id"), (1, "type"),
                   (2, "received_at"), (2, "type")]
    assert {r["class"] for r in rows} == {"MISSING_REQUIRED_FIELDS"}
    assert {r["action"] for r in rows} == {"reject_unless_trusted_enrichment_exists"}


def test_schema_drift_scopes_in_table_order(spark):
    texts = ['{"userId": 1, "timestamp": "x", "event_id": "e", "properties": {"ua": "a", "page_path": "/"}}',
             '{"properties": "not an object", "props": {}}', '{"event_id": "e"}']
    rows = {(r["line"], r["scope"]): r["aliases"] for r in R.schema_drift(ev(spark, texts)).collect()}
    assert rows == {(1, "top_level"): ["timestamp", "userId"], (1, "properties"): ["page_path", "ua"],
                    (2, "top_level"): ["props"]}


def _pair(ts, received):
    return f'{{"event_id": "e", "ts": "{ts}", "received_at": "{received}"}}'


def test_timestamp_boundaries(spark):
    base = "2026-03-10T00:00:00"
    texts = [
        _pair("2026-03-10T00:00:05Z", base + "Z"),           # exactly 5 s: clean
        _pair("2026-03-10T00:00:05.000001Z", base + "Z"),    # just over 5 s: impossible
        _pair("2026-03-10T00:00:47.190000Z", base + "Z"),    # 47.19 s: skew_s 47
        _pair("2026-03-11T00:00:00Z", base + "Z"),           # exactly 24 h: impossible
        _pair("2026-03-11T00:00:00.000001Z", base + "Z"),    # over 24 h: future
        _pair("2026-03-10T02:00:05+02:00", base + "Z"),      # offset: 5 s, clean
        _pair("not a time", base + "Z"),
    ]
    e = ev(spark, texts)
    imp = {r["line"]: r["skew_s"] for r in R.impossible_timestamps(e).collect()}
    fut = {r["line"]: r["skew_s"] for r in R.future_timestamps(e).collect()}
    assert imp == {2: 5, 3: 47, 4: 86400}
    assert fut == {5: 86400}


def test_stale_events_tolerance(spark):
    texts = [_pair("2026-03-10T00:00:00Z", "2026-03-10T02:00:00Z"),
             _pair("2026-03-10T00:00:00Z", "2026-03-10T01:00:00Z")]
    e = ev(spark, texts)
    assert R.stale_events(e, None).count() == 0
    rows = R.stale_events(e, 3600).collect()
    assert [(r["line"], r["lateness_s"]) for r in rows] == [(1, 7200)]


def test_bot_pii_and_privacy(spark):
    # made-up addresses and numbers for the test
    texts = [
        '{"event_id": "e1", "properties": {"referrer": "https://x.test/?q=GoogleBot"}}',
        '{"event_id": "e2", "user_agent": " ", "userAgent": "HeadlessChrome", "properties": {"ua": "Spider"}}',
        '{"event_id": "e5", "user_agent": "\\t", "properties": {"userAgent": "my-CRAWLER/1"}}',
        '{"event_id": "e3", "properties": {"a": [{"b": {"note": "write to jo@example.com"}}], "phone": null}}',
        '{"event_id": "e4", "type": "privacy_request", "properties": {"request": "delete_all_data"}}',
    ]
    e = ev(spark, texts)
    # a blank top-level agent falls through to the properties, not to the top-level alias
    sig = {r["line"]: (r["referrer_term"], r["agent_term"]) for r in R.bot_signatures(e).collect()}
    assert sig == {1: ("bot", None), 3: (None, "crawler")}
    locs = {(r["line"], r["kind"], r["path"]) for r in R.pii_locations(e).collect()}
    assert (4, "email", "properties.a[0].b.note") in locs
    assert [r["line"] for r in R.privacy_requests(e).collect()] == [5]


def test_lines_without_personal_data_are_told_apart_before_any_walk(spark):
    # addresses and numbers are made up for the test
    held = ['{"properties":{"a":"x@example.org"}}', '{"properties":{"tel":1}}', '{"properties":{"a":["555 123 4567"]}}',
            '{"properties":{"\\u0065mail":1}}', '{"p\\u0072operties":{"a":"5551234567"}}', '{"type":"properties","properties":{"properties":{"ssn":"1"},"b":2}}']
    plain = ['{"event_id":"5551234567","properties":{"path":"/","n":12}}', '{"email":"x@example.org","properties":{"a":"b"}}']
    rows = R.with_keys(ev(spark, held + plain))
    assert {r.line for r in rows.where(P.may_hold(F.col("inner_text"))).collect()} == set(range(1, len(held) + 1))
    assert {r["line"] for r in R.pii_findings(ev(spark, held + plain)).collect()} == set(range(1, len(held) + 1))


def test_phone_search_finds_what_the_pattern_matches(spark):
    # numbers are made up for the test
    texts = ["5551234567", "+1 (555) 123-4567", "a(555)1234567", "12-555.123.4567", "555 123 456", "55 51 23 45 67", "(555 )123 4567", "x", "٥٥٥١٢٣٤٥٦٧"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.col("t").rlike(PHONE_PATTERN), F.col("t").rlike(PHONE_SEARCH)).collect()
    assert all(a == b for a, b in rows) and sum(a for a, _ in rows) == 5
