"""Reference SQL (DuckDB dialect) for queries whose result plain SQL states exactly.

The tables are views named after the input tables. The tests compare each
query's result with its statement here; each statement lives beside the code
of its query.
"""
from eventlens.operators.recovery import ARCHIVED_LINES_SQL, EXPIRED_ARCHIVE_DATES_SQL
from eventlens.sources.lines import NON_BLANK_LINES_SQL

QUERIES: dict[str, str] = {
    "scan_lines": NON_BLANK_LINES_SQL,
    "archive_raw_lines": ARCHIVED_LINES_SQL,
    "retention_expired_dates": EXPIRED_ARCHIVE_DATES_SQL,
}
