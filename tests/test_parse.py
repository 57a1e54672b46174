import contextlib
import io

from conftest import lines_df
from eventlens.config import ALIASES
from eventlens.operators.parse import _envelope_stages, canonical_events, envelope_from_parsed, parse_events, parse_lines, typed_events
from eventlens.sources.lines import scan_lines


def by_line(df):
    return {r["line"]: r for r in df.collect()}


def test_scan_lines_drops_blank_and_one_trailing_cr(spark):
    df = lines_df(spark, ['{"a":1}\r', "   ", "", "\t\r", '{"a":1}', "x\r\r"])
    rows = by_line(scan_lines(df))
    assert sorted(rows) == [1, 5, 6]
    assert rows[1]["raw"] == '{"a":1}'
    assert rows[6]["raw"] == "x\r"


def test_parse_kinds_and_strictness(spark):
    texts = [
        '{"a": 1, "a": 2, "b": null}',   # repeated key counts once
        "[1, 2]", '"text"', "3.5", "true", "null",
        '{"a": 1} trailing', '{"a": 1', "﻿{}", "plain log text", "  {}  ",
    ]
    rows = by_line(parse_events(lines_df(spark, texts)))
    kinds = [rows[i + 1]["kind"] for i in range(len(texts))]
    assert kinds == ["object", "array", "string", "number", "boolean", "null",
                     "invalid", "invalid", "invalid", "invalid", "object"]
    assert rows[1]["n_keys"] == 2 and rows[1]["is_event"] and rows[1]["error"] is None
    assert rows[2]["n_keys"] is None and not rows[2]["is_event"] and rows[2]["error"]
    assert rows[11]["n_keys"] == 0


def test_typed_events_exact_keys(spark):
    texts = [
        '{"event_id": " e1 ", "tenant_id": "t", "type": "click", "ts": "2026-03-10T10:00:00+02:00",'
        ' "received_at": "2026-03-10T08:00:01Z", "properties": {"x": 1}}',
        '{"eventId": "e2", "event_id": 7, "tenant_id": "  ", "ts": "2026-02-30T00:00:00Z",'
        ' "received_at": "2026-03-10 08:00:01", "properties": "s"}',
    ]
    rows = by_line(typed_events(lines_df(spark, texts)))
    a, b = rows[1], rows[2]
    assert a["event_id"] == "e1" and a["type"] == "click" and a["props_kind"] == "object"
    assert (a["received_at"] - a["ts"]).total_seconds() == 1
    assert b["event_id"] is None and b["tenant_id"] is None and b["ts"] is None
    assert b["received_at"] is not None and b["props_kind"] == "string"
    assert a["bytes"] == len(texts[0].encode("utf-8"))


def test_first_usable_name_of_each_field(spark):
    # lines made up for the test: names that are blank, null or no string before one that is usable
    raws = ['{"event_id":" a ","id":"b","user":"u","ts":"2026-03-01","timestamp":"2026-03-02"}',
            '{"event_id":" ","id":null,"eventId":" c ","tenantId":"","org_id":"t","props":{"path":"","pathname":" /p","ua":"x"}}',
            '{"event_id":7,"id":"d","properties":null,"payload":{"referer":"r"},"userAgent":" ","ua":"y"}']
    rows = canonical_events(lines_df(spark, raws)).orderBy("line").collect()
    assert [(r.event_id, r.tenant_id, r.user_id, r.path, r.referrer, r.user_agent) for r in rows] == [
        ("a", None, "u", None, None, None), ("c", "t", None, "/p", None, "x"), (None, None, None, None, "r", "y")]
    assert [r.renamed for r in rows] == [["user"], ["eventId", "org_id", "props", "pathname", "ua"], ["payload", "referer", "ua"]]


def test_lines_carry_no_column_for_each_alias(spark):
    parsed = parse_lines(lines_df(spark, ["{}"]))
    aliases = sum(map(len, ALIASES.values()))
    widths = [len(stage) for stage in _envelope_stages()]
    assert envelope_from_parsed(parsed).count() == 1 and max(widths) < 2 * aliases


def test_strings_that_look_like_other_values(spark):
    raws = ['{"event_id":"12","tenant_id":"{a}","type":"true","user_id":"[1]","anonymous_id":"-1.5e3","id":"no"}',
            '{"event_id":12,"tenant_id":{"a":"b"},"type":true,"user_id":[1],"anonymous_id":-1.5e3,"id":"no"}',
            '{"eventID":"7","eventId":"8","org_id":9,"user":" \\u00a0u\\u2003","anonId":null,"anon_id":"\u00e9 "}']
    for read in (canonical_events, typed_events):
        a, b, c = read(lines_df(spark, raws)).select("event_id", "tenant_id", "type", "user_id", "anonymous_id").orderBy("line").collect()
        assert tuple(a) == ("12", "{a}", "true", "[1]", "-1.5e3") and set(b) == {None}
        assert tuple(c) == (("7", None, None, "u", "\u00e9") if read is canonical_events else (None,) * 5)


def test_fields_are_read_without_a_map_of_the_event(spark):
    fields = envelope_from_parsed(parse_lines(lines_df(spark, ["{}"]))).select("event_id", "c_tenant_id", "c_ts", "received_at")
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        fields.explain()
    assert "from_json" in plan.getvalue() and "map<string,variant>" not in plan.getvalue()


def test_end_of_line_is_found_without_reading_text(spark):
    # made-up lines that would end the value early or add another one
    parsed = parse_lines(lines_df(spark, ['{}]', '{},{"a":0}', '{}],{"a":0}', '{"a":0}']))
    assert [r.kind for r in parsed.orderBy("line").collect()] == ["invalid"] * 3 + ["object"]
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        parsed.explain()
    assert "VariantType" in plan.getvalue() and "$[1], StringType" not in plan.getvalue()
