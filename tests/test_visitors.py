from datetime import datetime, timedelta

from eventlens.operators.visitors import active_visitors, add_visitor_hours

ROWS = "tenant_id string, anonymous_id string, received_at timestamp"


def test_ranges_count_each_visitor_once(spark, tmp_path):
    store, start = str(tmp_path / "hours"), datetime(2026, 3, 1, 10)
    at = lambda day, hour=0: start + timedelta(days=day, hours=hour)
    first = [("t", "a", at(0)), ("t", "a", at(0, 1)), ("t", "b", at(0)), ("t", None, at(0)), ("t", "a", at(6)), ("t", "c", at(7)), ("s", "a", at(7)), ("s", None, at(40))]
    late = [("t", "d", at(0)), ("t", "a", at(0))]
    add_visitor_hours(spark.createDataFrame(first, ROWS), store, "1")
    add_visitor_hours(spark.createDataFrame(late, ROWS), store, "2")
    add_visitor_hours(spark.createDataFrame(late, ROWS), store, "2")  # run again after a stop
    found = {(r.tenant_id, (r.day - start.date()).days): tuple(r)[2:] for r in active_visitors(spark, store).collect()}
    assert found == {("t", 0): (6, 3, 3, 3), ("t", 6): (1, 1, 3, 3), ("t", 7): (1, 1, 2, 4), ("s", 7): (1, 1, 1, 1), ("s", 40): (1, 0, 0, 0)}


def test_estimates_are_close_for_many_visitors(spark, tmp_path):
    store, day = str(tmp_path / "hours"), datetime(2026, 3, 1)
    rows = spark.range(60_000).selectExpr("'t' AS tenant_id", "concat('v', id % 20000) AS anonymous_id", f"timestamp'{day}' + make_dt_interval(id % 3) AS received_at")
    add_visitor_hours(rows, store, "1")
    last = active_visitors(spark, store).orderBy("day").collect()[-1]
    assert last.events == 20_000 and all(abs(n - 20_000) < 1000 for n in tuple(last)[3:])
