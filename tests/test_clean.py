import datetime as dt

from conftest import lines_df
from eventlens.operators import audit as A
from eventlens.operators import clean as C
from eventlens.operators.parse import parse_lines
from eventlens.plans import queries as Q

UTC = dt.timezone.utc


def canon(spark, texts, source="s"):
    return C.canonicalise(parse_lines(lines_df(spark, texts, source)))


def ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=None)


def test_enrich_fills_only_null_fields_from_agreeing_receipts(spark):
    texts = [
        '{"event_id": "a"}',                                               # both filled
        '{"event_id": "b", "tenant_id": "own", "received_at": "2026-03-10T00:00:00Z"}',  # never overwritten
        '{"event_id": "c"}',                                               # receipts disagree on tenant
        '{"event_id": "d"}',                                               # no receipt
    ]
    receipts = spark.createDataFrame([
        (1, "s", 1, "t1", ts("2026-03-10T01:00:00"), "k"),
        (2, "s", 2, "t2", ts("2026-03-10T02:00:00"), "k"),
        (3, "s", 3, "t3", ts("2026-03-10T03:00:00"), "k"),
        (4, "s", 3, "t4", ts("2026-03-10T03:00:00"), "k"),
    ], "receipt_id bigint, source string, line bigint, tenant_id string, received_at timestamp, write_key string")
    rows = {r["line"]: r for r in C.enrich_trusted(canon(spark, texts), receipts).collect()}
    assert len(rows) == 4
    assert (rows[1]["tenant_id"], rows[1]["filled"]) == ("t1", ["tenant_id", "received_at"])
    assert (rows[2]["tenant_id"], rows[2]["filled"]) == ("own", [])
    assert rows[2]["received_at"] == ts("2026-03-10T00:00:00")
    assert (rows[3]["tenant_id"], rows[3]["filled"]) == (None, ["received_at"])
    assert (rows[4]["tenant_id"], rows[4]["received_at"], rows[4]["filled"]) == (None, None, [])


def test_clock_correction_picks_latest_approval(spark):
    def ev(tenant, t, r):
        return f'{{"event_id": "x", "tenant_id": "{tenant}", "ts": "{t}", "received_at": "{r}"}}'
    texts = [
        ev("t", "2026-03-10T00:00:47Z", "2026-03-10T00:00:00Z"),   # 47 s ahead, corrected by the newer offset
        ev("t", "2026-03-20T00:00:47Z", "2026-03-20T00:00:00Z"),   # after valid_to of the newer one: older applies
        ev("u", "2026-03-10T00:00:47Z", "2026-03-10T00:00:00Z"),   # no offset for this tenant
        '{"event_id": "y", "tenant_id": "t", "received_at": "2026-03-10T00:00:00Z"}',
    ]
    offsets = spark.createDataFrame([
        (1, "t", ts("2026-03-01T00:00:00"), None, 10_000_000, "old"),
        (2, "t", ts("2026-03-05T00:00:00"), ts("2026-03-15T00:00:00"), 47_000_000, "new"),
    ], "offset_id bigint, tenant_id string, valid_from timestamp, valid_to timestamp, offset_us bigint, reason string")
    e = canon(spark, texts).withColumn("filled", C.F.array())
    rows = {r["line"]: r for r in C.correct_clock(e, offsets).collect()}
    assert (rows[1]["offset_us"], rows[1]["skew_status"]) == (47_000_000, "ok")
    assert rows[1]["ts_corrected"] == ts("2026-03-10T00:00:00") and rows[1]["ts"] == ts("2026-03-10T00:00:47")
    assert (rows[2]["offset_us"], rows[2]["skew_status"]) == (10_000_000, "impossible")
    assert (rows[3]["offset_us"], rows[3]["skew_status"]) == (None, "impossible")
    assert (rows[4]["ts_corrected"], rows[4]["skew_status"]) == (None, "unknown")


def test_keep_first_marks_later_copies(spark):
    texts = ['{"event_id": "e", "tenant_id": "t"}', '{"eventId": "e", "tenantId": "t"}',
             '{"event_id": "e"}', '{"event_id": "e"}', '{"tenant_id": "t"}', '{"tenant_id": "t"}']
    rows = {r["line"]: r for r in C.keep_first(canon(spark, texts)).collect()}
    assert [rows[i]["is_copy"] for i in range(1, 7)] == [False, True, False, True, False, False]
    assert (rows[2]["first_source"], rows[2]["first_line"]) == ("s", 1)
    assert rows[4]["first_line"] == 3 and rows[6]["first_line"] == 6


def test_batch_jobs_read_lines_once(spark, tmp_path):
    spark.createDataFrame([], "source string, line bigint, raw string").write.parquet(f"{tmp_path}/lines")
    parsed = parse_lines(spark.read.parquet(f"{tmp_path}/lines"))
    receipts = spark.createDataFrame([], "source string, line bigint, tenant_id string, received_at timestamp")
    offsets = spark.createDataFrame([], "offset_id bigint, tenant_id string, valid_from timestamp, valid_to timestamp, offset_us bigint")
    for rows in (A.audit_base(parsed), C.clean_rows(parsed, receipts, offsets, copy_rule=False)):
        assert rows._jdf.queryExecution().optimizedPlan().toString().count("Relation [source") == 1


def test_receipts_fill_no_fields_of_lines_that_are_no_events(spark):
    # made-up lines and receipts for the test
    lines = spark.createDataFrame([("f", 1, "[1]"), ("f", 2, '{"event_id": "e", "type": "click"}')], "source string, line bigint, raw string")
    receipts = spark.sql("SELECT 'f' AS source, id AS line, 't' AS tenant_id, TIMESTAMP '2026-03-01 00:00:00' AS received_at FROM range(1, 3)")
    offsets = spark.createDataFrame([], "offset_id bigint, tenant_id string, valid_from timestamp, valid_to timestamp, offset_us bigint")
    rows = {r.line: (r.route, r.tenant_id) for r in C.clean_rows(parse_lines(lines), receipts, offsets, copy_rule=False).collect()}
    assert rows == {1: ("quarantine", None), 2: ("accepted", "t")}


def test_properties_are_masked_only_where_they_are_used(spark, monkeypatch, capsys):
    receipts = spark.createDataFrame([], "source string, line bigint, tenant_id string, received_at timestamp")
    offsets = spark.createDataFrame([], "offset_id bigint, tenant_id string, valid_from timestamp, valid_to timestamp, offset_us bigint")
    stored = []
    monkeypatch.setattr(C, "stage_table", lambda df, name: stored.append(df) or df)
    cleaned = C.clean_rows(parse_lines(lines_df(spark, ['{"event_id":"a"}'])), receipts, offsets)
    for unused in (*stored, cleaned.groupBy("route").count()):
        unused.explain()
    assert stored and "redact_json_udf" not in capsys.readouterr().out
    cleaned.explain()
    assert "redact_json_udf" in capsys.readouterr().out


def test_route_and_export_read_stored_lines(spark, tmp_path, monkeypatch):
    # made-up events, one of them a copy and one that only a receipt gives its tenant
    event = '{"event_id": "%s", "type": "click", "received_at": "2026-03-02"%s}'
    raws = [event % (i, t) for i, t in (("a", ', "tenant_id": "t"'), ("a", ', "tenant_id": "t"'), ("b", ', "org_id": "t"'), ("c", ""), ("d", ', "tenant_id": "u"'))]
    lines_df(spark, [*raws, "[1]"], source="s").write.parquet(f"{tmp_path}/event_lines.parquet")
    spark.sql("SELECT 1L AS receipt_id, 's' AS source, 4L AS line, 't' AS tenant_id, TIMESTAMP '2026-03-02 00:00:00' AS received_at").write.parquet(f"{tmp_path}/gateway_receipts.parquet")
    spark.createDataFrame([], "offset_id bigint, tenant_id string, valid_from timestamp, valid_to timestamp, offset_us bigint").write.parquet(f"{tmp_path}/clock_offsets.parquet")

    def results(name, **stored):
        exported = Q.export_tenant_range(spark, str(tmp_path), "t", "2026-03-01", "2026-04-01", ["event_id", "tenant_id"], "parquet", f"{tmp_path}/{name}", **stored)
        return sorted(Q.route_events(spark, str(tmp_path), **stored).collect()), sorted(exported.collect())

    parsed = results("parsed")
    assert len(parsed[0]) == 6 and [r.event_id for r in parsed[1]] == ["a", "b", "c"]
    stored = Q.canonical_table(spark, str(tmp_path))
    monkeypatch.setattr(Q, "parse_lines", None)
    assert results("stored", canonical=stored) == parsed


def test_lines_are_routed_without_their_text(spark):
    # made-up lines, one of them a copy and one that is no event
    event = '{"event_id": "%s", "type": "click", "received_at": "2026-03-02", "tenant_id": "t"}'
    lines = C.canonical_lines(parse_lines(lines_df(spark, [event % "a", event % "a", event % "b", "[1]"])))
    receipts = spark.createDataFrame([], "source string, line bigint, tenant_id string, received_at timestamp")
    offsets = spark.createDataFrame([], "offset_id bigint, tenant_id string, valid_from timestamp, valid_to timestamp, offset_us bigint")
    whole, short = (C.clean_canonical(df, receipts, offsets) for df in (lines, lines.drop("raw", "_text")))
    assert set(whole.columns) - set(short.columns) == {"raw", "properties_redacted"}
    assert sorted(short.collect()) == sorted(whole.select(short.columns).collect())
    assert [r.route for r in short.orderBy("line").collect()] == ["accepted", "quarantine", "accepted", "quarantine"]
