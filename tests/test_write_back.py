"""Jobs that write rows back: replay, dead-letter retries, and traffic windows of a finite stream."""

from pyspark.sql import functions as F

from eventlens.plans import queries as Q
from eventlens.sources.versions import read_published


def test_second_replay_adds_nothing(spark, data_root, tmp_path):
    dest = str(tmp_path / "replayed")
    first = Q.replay_missing_events(spark, f"{data_root}/sf0.001", dest=dest).count()
    assert first > 0
    assert Q.replay_missing_events(spark, f"{data_root}/sf0.001", dest=dest).count() == 0
    assert spark.read.parquet(dest).count() == first


def test_retries_write_recovered_and_pending(spark, data_root, tmp_path):
    data, dest = f"{data_root}/sf0.001", str(tmp_path / "retried")
    out = Q.retry_dead_letters(spark, data, dest=dest)
    letters = spark.read.parquet(f"{data}/dead_letters.parquet")
    assert out.count() == letters.count()
    pending = spark.read.parquet(dest + "/pending")
    assert pending.columns == letters.columns
    want = out.where("status = 'pending'").select("dl_id", "attempt").collect()
    assert sorted(pending.select("dl_id", "attempt").collect()) == sorted(want)
    recovered = out.where("status = 'recovered'").select("source", "line").distinct().collect()
    assert sorted(spark.read.parquet(dest + "/recovered").select("source", "line").collect()) == sorted(recovered)


def test_backfill_adds_users_to_unresolved_events_only(spark, data_root):
    data = f"{data_root}/sf0.001"
    plain = {(r.source, r.line): r for r in Q.resolve_identities(spark, data).collect()}
    filled = Q.identity_backfill(spark, data).collect()
    assert len(filled) == len(plain)
    for r in filled:
        old = plain[r.source, r.line]
        assert old.resolved_by is None if r.resolved_by == "backfill" else r == old
    assert any(r.resolved_by == "backfill" for r in filled)


def test_erased_subjects_stay_out_of_replays_retries_and_exports(spark, data_root, tmp_path):
    data, root = f"{data_root}/sf0.001", str(tmp_path / "erased")
    Q.erase_subjects_everywhere(spark, data, dest=root)
    ids = read_published(spark, root, "erased_ids").cache()
    of_subjects = lambda rows: rows.join(ids, (rows.tenant_id == ids.tenant_id) & F.expr("id = CASE field WHEN 'user_id' THEN %s ELSE anonymous_id END" % "rows.user_id"), "left_semi")
    replayed = Q.replay_missing_events(spark, data, dest=str(tmp_path / "replay"), erased=root)
    assert replayed.count() and not of_subjects(replayed.alias("rows")).count()
    retried = Q.retry_dead_letters(spark, data, dest=str(tmp_path / "retry"), erased=root)
    assert 0 < retried.count() <= spark.read.parquet(f"{data}/dead_letters.parquet").count()
    tenant = ids.first().tenant_id
    columns = ["source", "line", "tenant_id", "user_id", "anonymous_id"]
    exports = [Q.export_tenant_range(spark, data, tenant, "2026-03-01", "2026-04-01", columns, "parquet", str(tmp_path / f"export{i}"), erased=e) for i, e in enumerate([None, root])]
    assert of_subjects(exports[0].alias("rows")).count() == exports[0].count() - exports[1].count() > 0
    assert not of_subjects(exports[1].alias("rows")).count()
