from datetime import datetime

from eventlens.operators.recovery import repair_warehouse
from eventlens.sources.versions import read_published

T = datetime(2026, 3, 10)
WAREHOUSE = ("wh_id long, tenant_id string, event_id string, anonymous_id string, user_id string, type string, ts timestamp, received_at timestamp, "
             "consumed_at timestamp, properties string, batch_id long")


def test_repair_inserts_corrects_and_removes_double_writes(spark, tmp_path):
    accepted = spark.createDataFrame(
        [("t", e, visitor, user, kind, T, T, '{"a":1}') for e, visitor, user, kind in (
            ("same", "v", None, "click"), ("twice", "v", "u", "click"), ("changed", "v", "u", "click"), ("second_changed", "v", "u", "click"), ("missing", None, None, "scroll"))],
        "tenant_id string, event_id string, anonymous_id string, user_id string, type string, ts timestamp, received_at timestamp, properties_redacted string")
    stored = [(1, "same", "v", None, "click"), (3, "twice", "v", "u", "click"), (2, "twice", "v", "u", "click"), (4, "changed", "v", "u", "custom"),
              (5, "second_changed", "v", "u", "click"), (6, "second_changed", "v", None, "click"), (8, "extra", "w", "x", "click"), (7, "extra", "v", "y", "scroll")]
    warehouse = spark.createDataFrame([(i, "t", e, v, u, k, T, T, T, "{}", 4) for i, e, v, u, k in stored], WAREHOUSE)
    root = str(tmp_path / "repaired")
    actions = {r.event_id: tuple(r)[2:] for r in repair_warehouse(accepted, warehouse, root).collect()}
    assert actions == {
        "same": ("keep", 0, "click", "v", None), "twice": ("keep", 1, "click", "v", "u"), "changed": ("update", 0, "click", "v", "u"),
        "second_changed": ("update", 1, "click", "v", "u"), "missing": ("insert", 0, "scroll", None, None), "extra": ("review", 0, "scroll", "v", "y")}

    repaired = read_published(spark, root, "warehouse")
    rows = {r.wh_id: r for r in repaired.collect()}
    assert repaired.columns == warehouse.columns and len(rows) == repaired.count() == 7
    assert {i for i in rows if i <= 8} == {1, 2, 4, 5, 7, 8} and rows[4].type == "click"
    new = next(r for i, r in rows.items() if i > 8)
    assert (new.event_id, new.properties, new.batch_id) == ("missing", '{"a":1}', 5) and new.consumed_at is not None
    assert {r.wh_id for r in read_published(spark, root, "review").collect()} == {7, 8}

    again = repair_warehouse(accepted, repaired, root).collect()
    assert {(r.action, r.removed_rows) for r in again} == {("keep", 0), ("review", 0)}
    assert read_published(spark, root, "warehouse").count() == 7


def test_repair_of_an_empty_warehouse(spark, tmp_path):
    accepted = spark.createDataFrame([("t", "e", "v", "u", "click", T, T, None)],
                                     "tenant_id string, event_id string, anonymous_id string, user_id string, type string, ts timestamp, received_at timestamp, properties_redacted string")
    root = str(tmp_path / "repaired")
    assert [r.action for r in repair_warehouse(accepted, spark.createDataFrame([], WAREHOUSE), root).collect()] == ["insert"]
    assert read_published(spark, root, "warehouse").first().properties == "{}"
    assert repair_warehouse(accepted.limit(0), spark.createDataFrame([], WAREHOUSE), root).count() == 0
