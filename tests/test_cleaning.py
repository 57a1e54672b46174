import json

import pytest

from eventlens.operators.recovery import ARCHIVED
from eventlens.sources.versions import read_every_version
from eventlens.streaming import cleaning
from eventlens.streaming.cleaning import remember_accepted, routed_lines, start_cleaning

# Made-up events of one tenant.
event = lambda event_id, **more: json.dumps({"event_id": event_id, "tenant_id": "t", "type": "click", "received_at": "2026-03-10T10:00:00Z", **more})


def test_each_run_cleans_only_new_lines(spark, tmp_path, monkeypatch):
    archive, root, checkpoint = (str(tmp_path / name) for name in ("archive", "routed", "checkpoint"))
    receipts = spark.createDataFrame([], "source string, line long, tenant_id string, received_at timestamp")
    offsets = spark.createDataFrame([], "offset_id long, tenant_id string, valid_from timestamp, valid_to timestamp, offset_us long")
    remember_accepted(spark.createDataFrame([("f", 1, "accepted", "old", "t"), ("f", 2, "rejected", "never", "t")], "source string, line long, route string, event_id string, tenant_id string"), root)

    def run(*raws, source):
        rows = [(source, i, raw, None) for i, raw in enumerate(raws, 1)]
        spark.createDataFrame(rows, ARCHIVED).write.mode("append").partitionBy("ingest_date").parquet(archive)
        start_cleaning(spark, archive, receipts, offsets, root, checkpoint, available_now=True).awaitTermination()
        return {(r.source, r.line): r.route for r in routed_lines(spark, root).collect()}

    first = run(event("old"), event("never"), event("a"), "", "no json", event("a"), event("b", received_at=None), source="g")
    assert first == {("g", 1): "quarantine", ("g", 2): "accepted", ("g", 3): "accepted", ("g", 5): "quarantine", ("g", 6): "quarantine", ("g", 7): "rejected"}

    # The second run stops after its rows are cleaned, but before they are listed; the third takes them up again.
    publish, lines = cleaning.publish, (event("a"), event("c"))
    monkeypatch.setattr(cleaning, "publish", lambda *args, **more: 1 / 0)
    with pytest.raises(Exception):
        run(*lines, source="e")
    monkeypatch.setattr(cleaning, "publish", publish)
    second = run(source="e")
    assert second == {**first, ("e", 1): "quarantine", ("e", 2): "accepted"}
    assert run(source="e") == second and routed_lines(spark, root).count() == len(second)
    letters = read_every_version(spark, root, "dead_letters", "source string, line long, raw string, error string, route string").collect()
    assert sorted((r.source, r.line) for r in letters) == [("e", 1), ("g", 1), ("g", 5), ("g", 6), ("g", 7)]
