"""Queries with a plain-SQL statement, compared with DuckDB over the smallest tables."""

import math
import os

import duckdb
import pytest

from eventlens.plans import queries as Q
from eventlens.plans.reference_sql import QUERIES

TABLES = ("event_lines", "warehouse_events")


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, data_root, name):
    sf = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf, t + '.parquet')}')")
    want_df = con.execute(QUERIES[name]).to_arrow_table().to_pandas()
    got_df = getattr(Q, name)(spark, sf).toPandas()
    cols = list(got_df.columns)
    assert sorted(cols) == sorted(want_df.columns)

    def rows(df):
        out = []
        for rec in df[cols].itertuples(index=False):
            out.append(tuple(None if (isinstance(v, float) and math.isnan(v)) else _norm(getattr(v, "to_pydatetime", lambda: v)()) for v in rec))
        return sorted(out, key=repr)

    assert rows(got_df) == rows(want_df)
