"""Masking and erasure of personal data; all addresses and numbers are made up for the tests."""

import json

import pandas as pd
from conftest import lines_df

from eventlens.functions.redact import redact_json_text
from eventlens.operators.clean import canonicalise, redact_properties
from eventlens.operators.erasure import privacy_erasure
from eventlens.operators.parse import parse_lines


def masked(value):
    text, n = redact_json_text(json.dumps(value))
    assert redact_json_text(text)[0] == text
    return json.loads(text), n


def test_every_address_is_masked():
    assert masked({"a": "a@example.com%2Cb@example.org"}) == ({"a": "[REDACTED][REDACTED]"}, 2)
    assert masked({"a": ["x"] * 12 + ["a@example.com"]}) == ({"a": ["x"] * 12 + ["[REDACTED]"]}, 1)
    assert masked({"a": "call 555-123-4567 now", "email": None, "phone": 5}) == ({"a": "call [REDACTED] now", "email": None, "phone": "[REDACTED]"}, 2)


def test_deep_trees_and_numbers():
    deep = "b@example.com"
    for _ in range(300):
        deep = [{"k": deep}]
    assert "example" not in redact_json_text(json.dumps(deep))[0]
    text = '{"n":12345678901234567.123,"m":1e400,"i":-0}'
    assert redact_json_text(text) == (text, 0)


def test_column_form_keeps_null_properties(spark):
    raws = ['{"event_id":"1","properties":{"q":"c@example.com"}}', '{"event_id":"2","properties":null}', '{"event_id":"3"}']
    rows = {r.line: (r.properties_redacted, r.n_redacted) for r in redact_properties(canonicalise(parse_lines(lines_df(spark, raws)))).collect()}
    assert rows == {1: ('{"q":"[REDACTED]"}', 1), 2: (None, 0), 3: (None, 0)}


def test_erasure_leaves_other_lines_as_they_were(spark):
    request = '{"event_id":"1","tenant_id":"t","user_id":"u","type":"privacy_request","properties":{"request":"delete_all_data"}}'
    raws = [request, "", '{"event_id":"2","tenant_id":"t","user_id":"v","type":"click"}\r', "not json", '{"event_id":"3","tenant_id":"t","user_id":"u","type":"click"}']
    lines = lines_df(spark, raws)
    erased, remaining = privacy_erasure(parse_lines(lines), lines)
    assert {r.line for r in erased.collect()} == {1, 5}
    assert {r.line: r.raw for r in remaining.collect()} == {2: raws[1], 3: raws[2], 4: raws[3]}
