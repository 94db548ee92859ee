"""Spark jobs against their expected-result SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb
import pytest

from feedlake import catalog
from feedlake.operators.expected_sql import expected_sql
from feedlake.sources.landed import TABLES

JOBS = {
    "request_stats": catalog.request_stats,
    "slug_collision_check": catalog.slug_collision_check,
    "late_arrivals": catalog.late_arrivals,
    "failure_ledger": catalog.failure_ledger,
    "stuck_runs": catalog.stuck_runs,
    "archive_reconcile": catalog.archive_reconcile,
    "request_outcomes": catalog.request_outcomes,
    "source_run_metrics": catalog.source_run_metrics,
    "source_freshness": catalog.source_freshness,
    "run_summary": catalog.run_summary,
}


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck_rows(base, sql):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_expected_sql(spark, data_dir, name):
    base = os.path.join(data_dir, "sf0.01")
    sql = expected_sql()[name]
    cols, expected = duck_rows(base, sql)
    df = JOBS[name](spark, base)
    assert df.columns == cols
    got = Counter(tuple(norm(x) for x in r) for r in df.collect())
    want = Counter(tuple(norm(x) for x in r) for r in expected)
    assert got == want
