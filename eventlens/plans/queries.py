"""Named jobs over a folder of input tables.

Every function has the signature (spark, data_dir) -> DataFrame, reads
`<data_dir>/<table>.parquet` and returns the result with the documented
columns. Parameters that a caller would normally choose are given as keyword
arguments with the defaults used for the standard reports.
"""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.config import DEFAULT_RULES, Rules
from eventlens.operators import audit as A
from eventlens.operators import clean as C
from eventlens.operators import erasure as E
from eventlens.operators import identity as I
from eventlens.operators import recovery as RC
from eventlens.operators import rules as R
from eventlens.operators import visitors as V
from eventlens.operators.parse import canonical_events, events, parse_events as _parse_events, parse_lines, typed_events as _typed
from eventlens.session import configure, work_path
from eventlens.sources.lines import scan_lines as _scan
from eventlens.sources.staging import stage_table
from eventlens.sources.tables import load, table_path
from eventlens.sources.versions import publish, read_published

FINDING = ("source", "line", "event_id", "tenant_id", "class", "reason", "action")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return load(spark, data_dir, "event_lines")


def _ev(spark, data_dir):
    return events(_lines(spark, data_dir))


# ---- parsing ------------------------------------------------------------------

def scan_lines(spark, data_dir):
    return _scan(_lines(spark, data_dir))


def parse_events(spark, data_dir):
    return _parse_events(_lines(spark, data_dir))


def typed_events(spark, data_dir):
    return _typed(_lines(spark, data_dir))


# ---- audit rules --------------------------------------------------------------

def malformed_lines(spark, data_dir):
    return R.malformed_findings(parse_lines(_lines(spark, data_dir))).select(*FINDING)


def missing_required(spark, data_dir):
    return R.missing_required(_ev(spark, data_dir))


def schema_drift(spark, data_dir):
    return R.schema_drift(_ev(spark, data_dir))


def impossible_timestamps(spark, data_dir):
    return R.impossible_timestamps(_ev(spark, data_dir))


def future_timestamps(spark, data_dir):
    return R.future_timestamps(_ev(spark, data_dir))


def stale_events(spark, data_dir, tolerance_s: Optional[float] = None):
    return R.stale_events(_ev(spark, data_dir), tolerance_s)


def bot_signatures(spark, data_dir):
    return R.bot_signatures(_ev(spark, data_dir))


def pii_locations(spark, data_dir):
    return R.pii_locations(_ev(spark, data_dir))


def pii_findings(spark, data_dir):
    return R.pii_findings(_ev(spark, data_dir))


def privacy_requests(spark, data_dir):
    return R.privacy_requests(_ev(spark, data_dir))


def duplicate_groups(spark, data_dir):
    return A.duplicate_groups(_ev(spark, data_dir), "tenant")


def duplicate_groups_global(spark, data_dir):
    return A.duplicate_groups(_ev(spark, data_dir), "global")


def bot_bursts(spark, data_dir):
    return A.bot_bursts(_ev(spark, data_dir))


def _audit(spark, data_dir, rules: Rules = DEFAULT_RULES):
    base = stage_table(A.audit_base(parse_lines(_lines(spark, data_dir)), rules), "audit_base")
    return base, A.findings_from_base(base, rules)


def audit_event_log(spark, data_dir, dest: Optional[str] = None):
    """The whole audit: writes findings (JSON), the summary and the sorted report; returns the findings."""
    base, findings = _audit(spark, data_dir)
    staged = stage_table(findings, "audit_findings")
    A.write_audit(staged, dest or work_path(spark, "audit"))
    return staged.select(*FINDING)


def anomaly_summary(spark, data_dir):
    return A.anomaly_summary(_audit(spark, data_dir)[1])


def anomaly_report(spark, data_dir):
    return A.anomaly_report(_audit(spark, data_dir)[1])


def tenant_daily_findings(spark, data_dir):
    base, findings = _audit(spark, data_dir)
    return A.tenant_daily_findings(base, findings)


# ---- cleaning -----------------------------------------------------------------

def _canon(spark, data_dir):
    return C.canonicalise(parse_lines(_lines(spark, data_dir)))


def canonicalise_events(spark, data_dir):
    return canonical_events(_lines(spark, data_dir))


ENRICHED = ("source", "line", "event_id", "tenant_id", "anonymous_id", "user_id", "type", "ts", "received_at")


def enrich_trusted(spark, data_dir):
    ev = C.enrich_trusted(_canon(spark, data_dir), load(spark, data_dir, "gateway_receipts"))
    return ev.select(*ENRICHED, "filled")


def correct_clock(spark, data_dir):
    ev = C.enrich_trusted(_canon(spark, data_dir), load(spark, data_dir, "gateway_receipts"))
    ev = C.correct_clock(ev, load(spark, data_dir, "clock_offsets"))
    return ev.select("source", "line", "tenant_id", "event_id", "ts", "received_at", "ts_corrected",
                     "offset_us", "skew_status")


def keep_first(spark, data_dir):
    return C.keep_first(_canon(spark, data_dir)).select(
        "source", "line", "tenant_id", "event_id", "is_copy", "first_source", "first_line")


def redact_pii(spark, data_dir):
    return C.redact_properties(_canon(spark, data_dir)).select(
        "source", "line", "tenant_id", "event_id", "properties_redacted", "n_redacted")


def bot_score(spark, data_dir, w_signature: float = 1.0, w_burst: float = 3.0):
    return C.bot_score(_ev(spark, data_dir), w_signature, w_burst)


def canonical_table(spark, data_dir):
    """The archive's lines with their canonical fields, stored: give it as `canonical` to jobs that follow each other, so lines are parsed once."""
    return stage_table(C.canonical_lines(parse_lines(_lines(spark, data_dir))), "canonical")


def route_events(spark, data_dir, stale_tolerance_s: Optional[float] = None, canonical: Optional[DataFrame] = None):
    routed = C.route_events(parse_lines(_lines(spark, data_dir)), stale_tolerance_s) if canonical is None else C.route_canonical(canonical, stale_tolerance_s)
    return routed.select("source", "line", "tenant_id", "event_id", "route", "reason")


def _cleaned(spark, data_dir, copy_rule: bool = True, canonical: Optional[DataFrame] = None):
    if canonical is not None:
        return C.clean_canonical(canonical, load(spark, data_dir, "gateway_receipts"), load(spark, data_dir, "clock_offsets"), copy_rule=copy_rule)
    return C.clean_rows(parse_lines(_lines(spark, data_dir)), load(spark, data_dir, "gateway_receipts"),
                        load(spark, data_dir, "clock_offsets"), copy_rule=copy_rule)


def clean_and_route_events(spark, data_dir, dest: Optional[str] = None):
    """Nightly cleaning: writes the routed table (by route) and the dead-letter table; returns the routed rows."""
    cleaned = stage_table(_cleaned(spark, data_dir), "cleaned")
    C.write_routes(cleaned, dest or work_path(spark, "clean"))
    return cleaned.select(*C.CLEAN_COLUMNS)


def privacy_erasure(spark, data_dir, dest: Optional[str] = None):
    """Erased lines per subject; publishes the archive without them and the handled requests under dest."""
    lines = load(spark, data_dir, "event_lines")
    erased, remaining = E.privacy_erasure(parse_lines(_lines(spark, data_dir)), lines)
    erased = stage_table(erased, "erased")
    requests = erased.groupBy("tenant_id", "user_id", "request_source", "request_line").agg(F.count("*").alias("erased_lines"))
    publish(spark, dest or work_path(spark, "erasure"), {
        "archive": remaining.select("source", "line", "raw"), "requests": requests.withColumn("handled_at", F.current_timestamp())})
    return erased


def erase_subjects_everywhere(spark, data_dir, dest: Optional[str] = None):
    """Erase subjects from the archive, landing files, warehouse and dead letters, and register them under dest;
    returns the erased rows. Give dest as `erased` to replays, retries and exports to keep these subjects out."""
    configure(spark)
    stores = E.Stores(*(load(spark, data_dir, t) for t in ("event_lines", "landing_files", "warehouse_events", "dead_letters")))
    return E.erase_everywhere(stores, dest or work_path(spark, "erasure"))


def _not_erased(events, erased: Optional[str]):
    return E.without_erased(events, read_published(events.sparkSession, erased, "erased_ids")) if erased else events


# ---- identity and serving ---------------------------------------------------------

def identity_map_build(spark, data_dir, dest: Optional[str] = None):
    idmap = I.identity_map(_canon(spark, data_dir))
    path = dest or work_path(spark, "identity_map")
    idmap.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def resolve_identities(spark, data_dir, backfill: bool = False):
    canon = _canon(spark, data_dir)
    return I.resolve_identity(canon, I.identity_map(canon), backfill)


def identity_backfill(spark, data_dir):
    """Events with their visitor's user, where a later identification also covers earlier anonymous events."""
    return resolve_identities(spark, data_dir, backfill=True)


def identity_conflicts(spark, data_dir):
    return I.identity_conflicts(I.identity_map(_canon(spark, data_dir)))


def recent_behaviour(spark, data_dir, as_of: str = "2026-03-28 12:00:00", horizon: str = "24 hours"):
    return I.recent_behaviour(C.keep_first(_canon(spark, data_dir)), as_of, horizon)


def _accepted_routes(spark, data_dir):
    r = C.route_events(parse_lines(_lines(spark, data_dir)))
    return r.where(F.col("route") == "accepted")


def dashboard_rollup(spark, data_dir, grain: str = "hour"):
    return I.dashboard_rollup(_accepted_routes(spark, data_dir), grain)


def dashboard_distinct_approx(spark, data_dir, grain: str = "hour"):
    return I.dashboard_rollup(_accepted_routes(spark, data_dir), grain, approx=True)


def active_visitors(spark, data_dir, store: Optional[str] = None):
    """Add the accepted events to the stored hourly summaries and read daily, 7-day and 28-day visitors from these."""
    store = store or work_path(spark, "visitor_hours")
    V.add_visitor_hours(_accepted_routes(spark, data_dir), store, batch=data_dir)
    return V.active_visitors(spark, store)


def export_tenant_range(spark, data_dir, tenant: str, start: str, end: str, columns: Sequence[str], fmt: str, dest: str, erased: Optional[str] = None,
                        canonical: Optional[DataFrame] = None):
    """Export one tenant's accepted rows with start <= received_at < end; only `erased` (see erase_subjects_everywhere)
    and `canonical` (see canonical_table) may be left out."""
    return RC.export_range(_not_erased(_cleaned(spark, data_dir, canonical=canonical), erased), tenant, start, end, list(columns), fmt, dest)


# ---- archive and reconciliation -------------------------------------------------------

def archive_raw_lines(spark, data_dir, start_date=None, end_date=None, dest: Optional[str] = None):
    path = dest or work_path(spark, "archive")
    RC.archive_raw(_lines(spark, data_dir), path)
    return RC.read_archive(spark, path, start_date, end_date)


def retention_expired_dates(spark, data_dir, as_of: str = "2027-03-15", retention_days: int = 365):
    path = work_path(spark, "archive")
    RC.archive_raw(_lines(spark, data_dir), path)
    return RC.retention_expired_dates(RC.read_archive(spark, path), as_of, retention_days)


def reconcile_stage_counts(spark, data_dir):
    parsed = parse_lines(_lines(spark, data_dir))
    canon = stage_table(C.canonicalise(parsed).select("source", "line", "tenant_id", "event_id", "received_at"), "canonical")
    raw = stage_table(C.enrich_trusted(C.keep_first(canon), load(spark, data_dir, "gateway_receipts")), "raw_events")
    cleaned = C.clean_rows(parsed, load(spark, data_dir, "gateway_receipts"), load(spark, data_dir, "clock_offsets"))
    return RC.reconcile_counts(raw, cleaned, load(spark, data_dir, "warehouse_events"))


def reconcile_event_sets(spark, data_dir):
    accepted = _cleaned(spark, data_dir).where(F.col("route") == "accepted")
    return RC.reconcile_events(accepted, load(spark, data_dir, "warehouse_events"))


def replay_missing_events(spark, data_dir, start: str = "2026-03-01", end: str = "2026-04-01",
                          dest: Optional[str] = None, erased: Optional[str] = None):
    """Append accepted events that the warehouse lacks to the table at dest; returns the rows added."""
    accepted = _cleaned(spark, data_dir).where(F.col("route") == "accepted") \
        .select(*C.CLEAN_COLUMNS[:2], *C.CLEAN_COLUMNS[3:])
    return RC.append_missing(_not_erased(accepted, erased), load(spark, data_dir, "warehouse_events"), start, end,
                             dest or work_path(spark, "replay"))


def repair_warehouse(spark, data_dir, dest: Optional[str] = None):
    """Insert, correct and deduplicate warehouse rows to match the accepted events; publishes the repaired warehouse under dest."""
    accepted = _cleaned(spark, data_dir).where(F.col("route") == "accepted")
    return RC.repair_warehouse(accepted, load(spark, data_dir, "warehouse_events"), dest or work_path(spark, "repair"))


def retry_dead_letters(spark, data_dir, max_attempts: int = 5, dest: Optional[str] = None, erased: Optional[str] = None):
    """Route dead letters again. Writes recovered lines to `<dest>/recovered`, as cleaned rows, and
    pending dead letters with their new attempt count to `<dest>/pending`; returns every outcome.
    Letters of subjects in the register `erased` are left out of all three."""
    configure(spark)
    dl = load(spark, data_dir, "dead_letters")
    # every dead letter of one line carries that line's text, so one routing per line suffices
    lines = dl.select("source", "line", "raw").dropDuplicates(["source", "line"])
    routed = C.clean_rows(parse_lines(lines), load(spark, data_dir, "gateway_receipts"),
                          load(spark, data_dir, "clock_offsets"), copy_rule=False)
    routed = stage_table(routed.select(*C.CLEAN_COLUMNS), "retried_lines")
    if erased:
        kept = _not_erased(routed, erased)
        dl = dl.join(routed.join(kept, ["source", "line"], "left_anti").select("source", "line"), ["source", "line"], "left_anti").select(dl.columns)
        routed = kept
    j = dl.join(routed.select("source", "line", "route"), ["source", "line"], "left")
    attempt = (F.col("attempt") + 1).cast("int")
    route = F.coalesce(F.col("route"), F.lit("quarantine"))
    status = RC.retry_status(route, attempt, max_attempts)
    root = (dest or work_path(spark, "retry")).rstrip("/")
    routed.where(F.col("route").isin("accepted", "privacy")).write.mode("overwrite").parquet(root + "/recovered")
    j.where(status == "pending").withColumn("attempt", attempt).select(dl.columns) \
        .write.mode("overwrite").parquet(root + "/pending")
    return j.select("dl_id", "source", "line", attempt.alias("attempt"), route.alias("route"), status.alias("status"))


# ---- monitors ------------------------------------------------------------------------


# ---- usage -----------------------------------------------------------------------------


# ---- streaming ---------------------------------------------------------------------------------
# Each job reads event_lines as a stream, runs until the table is consumed
# (availableNow), and returns its sink read back as a table.

def _stream_paths(spark, name: str, dest: Optional[str]) -> tuple[str, str]:
    root = (dest or work_path(spark, name)).rstrip("/")
    return root, root + "/_checkpoint"
