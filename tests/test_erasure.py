import json

from pyspark.sql import functions as F

from eventlens.operators.erasure import Stores, erase_everywhere, without_erased
from eventlens.sources.landing import content_lines, drop_content_lines
from eventlens.sources.versions import read_published

# All ids and events are made up for the test.
DAY = "landing/dt=2026-03-10/"


def event(tenant, user, visitor, kind="click", **more):
    return json.dumps({"event_id": f"{tenant}{user}{visitor}{kind}", "tenant_id": tenant, "user_id": user, "anonymous_id": visitor, "type": kind,
                       "received_at": "2026-03-10T10:00:00Z", **more})


def stores(spark):
    request = event("t1", "u1", None, "privacy_request", properties={"request": "delete_all_data"})
    archive = [event("t1", "u1", "a1"), event("t1", None, "a1"), event("t2", "u1", "a1"), event("t1", "u2", "a2"), request, "not json u1", "", request,
               event("t1", "u3", "a1"), event(None, "u1", "a1")]
    lines = spark.createDataFrame([(DAY + "a.jsonl", i, raw) for i, raw in enumerate(archive, 1)], "source string, line long, raw string")
    landing = spark.createDataFrame([
        (DAY + "a.jsonl", "\n".join([archive[3], archive[0] + "\r", "", archive[1]])), (DAY + "b.jsonl", archive[2] + "\n"), (DAY + "c.jsonl", "")], "source string, content string")
    warehouse = spark.createDataFrame([(1, "t1", "u1", None, "x"), (2, "t1", None, "a1", "y"), (3, "t2", "u1", "a1", "z"), (4, "t1", " u1", "a2", "w")],
                                      "wh_id long, tenant_id string, user_id string, anonymous_id string, event_id string")
    letters = spark.createDataFrame([(7, DAY + "a.jsonl", 1, archive[0], "timeout"), (8, DAY + "a.jsonl", 1, archive[0], "timeout"), (9, DAY + "a.jsonl", 6, archive[5], "bad")],
                                    "dl_id long, source string, line long, raw string, error string")
    return Stores(lines, landing, warehouse, letters)


def test_subjects_leave_every_store_and_stay_out(spark, tmp_path):
    root, before = str(tmp_path / "erased"), stores(spark)
    erased = {tuple(r) for r in erase_everywhere(before, root).collect()}
    a = DAY + "a.jsonl"
    assert erased == {("archive", None, a, n, "t1", "u1") for n in (1, 2, 5, 8, 9)} | {("landing", None, a, n, "t1", "u1") for n in (2, 4)} | {
        ("warehouse", n, None, None, "t1", "u1") for n in (1, 2)} | {("dead_letters", n, a, 1, "t1", "u1") for n in (7, 8)}

    left = {name: read_published(spark, root, name) for name in ("archive", "landing", "warehouse", "dead_letters")}
    assert sorted(r.line for r in left["archive"].collect()) == [3, 4, 6, 7, 10]
    old = {r.source: r.content for r in before.landing.collect()}
    assert {r.source: r.content for r in left["landing"].collect()} == {**old, a: old[a].split("\n")[0] + "\n\n"}
    assert sorted(r.wh_id for r in left["warehouse"].collect()) == [3, 4] and [r.dl_id for r in left["dead_letters"].collect()] == [9]
    assert all(table.columns == getattr(before, name).columns for name, table in left.items())

    # The register outlives a later run over stores that no longer hold the request.
    assert erase_everywhere(Stores(**left), root).count() == 0
    register = read_published(spark, root, "erased_ids")
    assert {(r.tenant_id, r.field, r.id) for r in register.collect()} == {("t1", "user_id", "u1"), ("t1", "anonymous_id", "a1")}
    assert sorted(r.wh_id for r in without_erased(before.warehouse, register).collect()) == [3, 4]


def test_lines_within_stored_contents(spark):
    contents = {"a": "x\n\ny", "b": "x\r\n y\n", "c": "", "d": "\n", "e": "\n\n"}
    files = spark.createDataFrame(list(contents.items()), "source string, content string")
    found = content_lines(files).collect()
    lines = lambda text: text.split("\n")[:-1] + [part for part in text.split("\n")[-1:] if part]
    assert {(r.source, r.line, r.raw) for r in found} == {(s, i, raw) for s, text in contents.items() for i, raw in enumerate(lines(text), 1)}
    gone = spark.createDataFrame([("a", 3), ("a", 1), ("b", 1), ("e", 2), ("x", 1)], "source string, line long")
    assert dict(drop_content_lines(files.withColumn("n", F.lit(1)), gone).select("source", "content").collect()) == {"a": "\n", "b": " y\n", "c": "", "d": "\n", "e": "\n"}
