"""Explode jobs checked against DuckDB's own JSON reading of the same bodies."""

from __future__ import annotations

import os

import duckdb
import pytest

from feedlake import catalog

KEY = ["source", "pipeline_run_id", "try_number", "seq"]

# Per ok JSON response: how many records DuckDB finds, per feed shape.
COUNT_SQL = """
WITH r AS (SELECT DISTINCT ON (source, pipeline_run_id, try_number, seq) *, try(decode(body)) AS text
           FROM read_parquet('{base}/responses.parquet')),
s AS (SELECT source, shape FROM read_parquet('{base}/sources.parquet')),
j AS (SELECT r.*, s.shape, text::JSON AS doc FROM r JOIN s USING (source)
      WHERE status = 200 AND text IS NOT NULL AND json_valid(text)
        AND NOT coalesce(lower(response_headers['Content-Type']) LIKE '%text/html%', false))
SELECT source, pipeline_run_id, try_number, seq,
       CASE WHEN shape = 'notice_array'
            THEN json_array_length(doc) - CASE WHEN json_exists(doc, '$[0].legal') THEN 1 ELSE 0 END
            ELSE json_array_length(json_extract(doc, '$.jobs')) END AS n
FROM j WHERE shape = '{shape}'
"""


@pytest.mark.parametrize(
    "shape, job",
    [
        ("counted_envelope", catalog.explode_counted_envelope),
        ("notice_array", catalog.explode_notice_array),
        ("cursor_json", catalog.explode_cursor_pages),
    ],
)
def test_record_counts_per_response(spark, data_dir, shape, job):
    base = os.path.join(data_dir, "sf0.01")
    expected = {
        tuple(r[:4]): r[4]
        for r in duckdb.sql(COUNT_SQL.format(base=base, shape=shape)).fetchall()
        if r[4] is not None and r[4] > 0
    }
    got = {tuple(r[:4]): r[4] for r in job(spark, base).groupBy(*KEY).count().collect()}
    # Responses our gate rejects (for example a string inside jobs) have no rows; all others match.
    assert set(got) <= set(expected)
    assert all(got[k] == expected[k] for k in got)
    assert len(expected) - len(got) <= max(2, len(expected) // 20)


def test_latency_quantiles_within_one_percent_of_rank(spark, data_dir):
    import math

    base = os.path.join(data_dir, "sf0.01")
    values = {}
    for source, ms in duckdb.sql(
        f"SELECT source, elapsed_ms FROM read_parquet('{base}/attempts.parquet') WHERE elapsed_ms IS NOT NULL"
    ).fetchall():
        values.setdefault(source, []).append(ms)
    out = {r["source"]: r for r in catalog.latency_quantiles(spark, base).collect()}
    assert set(out) == set(values)
    for source, xs in values.items():
        xs.sort()
        n = len(xs)
        assert out[source]["attempts"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert xs[lo - 1] <= out[source][col] <= xs[hi - 1]
            assert out[source][col] in xs


def test_approx_distinct_within_five_percent(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    exact = {r["_source"]: r for r in catalog.records_per_source(spark, base).collect()}
    approx = {r["_source"]: r for r in catalog.approx_distinct_jobs(spark, base).collect()}
    assert set(exact) == set(approx)
    for source, r in exact.items():
        assert approx[source]["records"] == r["records"]
        assert abs(approx[source]["approx_distinct_jobs"] - r["distinct_jobs"]) <= 0.05 * r["distinct_jobs"]


def test_new_vs_seen_and_lifetimes_match_a_python_replay(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    manifests = {
        (r["source"], r["pipeline_run_id"]): r["committed_at"]
        for r in spark.read.parquet(f"{base}/run_manifests.parquet").collect()
    }
    ids: dict[tuple, set] = {}
    records: dict[tuple, int] = {}
    for r in catalog.bronze_all(spark, base).collect():
        key = (r["_source"], r["_pipeline_run_id"])
        if r["_source_job_id"] is not None:
            ids.setdefault(key, set()).add(r["_source_job_id"])
            records[(r["_source"], r["_source_job_id"])] = records.get((r["_source"], r["_source_job_id"]), 0) + 1
    seen: dict[str, set] = {}
    expected = {}
    for key in sorted(manifests, key=lambda k: (manifests[k], k[1])):
        mine = ids.get(key, set())
        before = seen.setdefault(key[0], set())
        expected[key] = (len(mine), len(mine - before), len(mine & before))
        before |= mine
    got = {
        (r["source"], r["pipeline_run_id"]): (r["distinct_ids"], r["new_records"], r["previously_seen_records"])
        for r in catalog.new_vs_seen(spark, base).collect()
    }
    assert got == expected
    lifetimes = {(r["source"], r["source_job_id"]): r for r in catalog.posting_lifetimes(spark, base).collect()}
    assert {k: r["records"] for k, r in lifetimes.items()} == records
    for (source, job), r in lifetimes.items():
        holders = [k for k in manifests if k[0] == source and job in ids.get(k, set())]
        first = min(holders, key=lambda k: (manifests[k], k[1]))
        assert (r["first_run_id"], r["runs"]) == (first[1], len(holders))


def test_state_commit_matches_a_python_fold(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    first_fetch = {
        (r[0], r[1], r[2]): r[3]
        for r in duckdb.sql(
            f"SELECT source, pipeline_run_id, try_number, min(fetched_at) FROM read_parquet('{base}/responses.parquet') GROUP BY ALL"
        ).fetchall()
    }
    manifests = duckdb.sql(
        f"SELECT source, pipeline_run_id, try_number, committed_at FROM read_parquet('{base}/run_manifests.parquet')"
    ).fetchall()
    expected = {}
    applied: dict[str, list] = {}
    for source, run, tr, committed in sorted(manifests, key=lambda m: (m[0], m[3], m[1])):
        read = first_fetch.get((source, run, tr), committed)
        done = applied.setdefault(source, [])
        at_read = sum(1 for t in done if t < read)
        outcome = "applied" if at_read == len(done) else "stale_skipped"
        if outcome == "applied":
            done.append(committed)
        expected[(source, run)] = (at_read, outcome, len(done))
    got = {
        (r["source"], r["pipeline_run_id"]): (r["version_at_read"], r["outcome"], r["version_after"])
        for r in catalog.state_commit(spark, base).collect()
    }
    assert got == expected


SEQ1_SQL = """
WITH d AS (SELECT DISTINCT ON (source, pipeline_run_id, try_number, seq) * FROM read_parquet('{base}/responses.parquet')),
e AS (SELECT *, max(try_number) OVER (PARTITION BY source, pipeline_run_id) AS eff FROM d),
s AS (SELECT source, shape FROM read_parquet('{base}/sources.parquet')),
f AS (SELECT source, pipeline_run_id, try_number, bool_or(coalesce(full_refresh, false)) AS fr
      FROM read_parquet('{base}/run_requests.parquet') GROUP BY ALL)
SELECT e.source, e.pipeline_run_id, e.try_number, e.fetched_at, sha256(e.body), e.status, coalesce(f.fr, false)
FROM e JOIN s USING (source) LEFT JOIN f USING (source, pipeline_run_id, try_number)
WHERE e.try_number = e.eff AND e.seq = 1 AND s.shape = '{shape}'
"""


def test_snapshot_change_matches_a_python_replay(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    ok = {(r["source"], r["pipeline_run_id"]): r["ok"] for r in catalog.validation_report(spark, base).collect()}
    runs_ = duckdb.sql(SEQ1_SQL.format(base=base, shape="notice_array")).fetchall()
    expected, last_ok = {}, {}
    for source, run, _tr, _at, sha, _status, fr in sorted(runs_, key=lambda r: (r[0], r[3], r[1])):
        prev = last_ok.get(source)
        same = prev == sha and not fr
        expected[(source, run)] = (prev, "not_modified" if same else "fetched")
        if ok.get((source, run)):
            last_ok[source] = sha
    got = {
        (r["source"], r["pipeline_run_id"]): (r["previous_sha256"], r["decision"])
        for r in catalog.snapshot_change(spark, base).collect()
    }
    assert got == expected


def test_validator_change_matches_a_python_replay(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    ok = {(r["source"], r["pipeline_run_id"]): r["ok"] for r in catalog.validation_report(spark, base).collect()}
    headers = {
        (r[0], r[1], r[2]): {k.lower(): v for k, v in sorted(r[3].items())}
        for r in duckdb.sql(
            f"SELECT source, pipeline_run_id, try_number, response_headers FROM read_parquet('{base}/responses.parquet') WHERE seq = 1"
        ).fetchall()
    }
    runs_ = duckdb.sql(SEQ1_SQL.format(base=base, shape="counted_envelope")).fetchall()
    expected, state = {}, {}
    for source, run, tr, _at, sha, status, fr in sorted(runs_, key=lambda r: (r[0], r[3], r[1])):
        etag, modified, held = state.get(source, (None, None, None))
        h = headers[(source, run, tr)]
        if status == 304:
            decision = "not_modified"
        elif sha == held and not fr:
            decision = "not_modified"
            etag = h.get("etag") or etag
            modified = h.get("last-modified") or modified
        else:
            decision = "fetched"
            if ok.get((source, run)):
                etag, modified, held = h.get("etag"), h.get("last-modified"), sha
        state[source] = (etag, modified, held)
        expected[(source, run)] = (decision, etag, modified, held)
    got = {
        (r["source"], r["pipeline_run_id"]): (r["decision"], r["etag_after"], r["last_modified_after"], r["content_sha256_after"])
        for r in catalog.validator_change(spark, base).collect()
    }
    assert got == expected


def test_multi_feed_change_matches_a_python_replay(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    ok = {(r["source"], r["pipeline_run_id"]): r["ok"] for r in catalog.validation_report(spark, base).collect()}
    rows = duckdb.sql(f"""
        WITH d AS (SELECT DISTINCT ON (source, pipeline_run_id, try_number, seq) * FROM read_parquet('{base}/responses.parquet')),
        e AS (SELECT *, max(try_number) OVER (PARTITION BY source, pipeline_run_id) AS eff,
                     min(fetched_at) OVER (PARTITION BY source, pipeline_run_id, try_number) AS first_at FROM d),
        s AS (SELECT source, shape FROM read_parquet('{base}/sources.parquet')),
        f AS (SELECT source, pipeline_run_id, try_number, bool_or(coalesce(full_refresh, false)) AS fr
              FROM read_parquet('{base}/run_requests.parquet') GROUP BY ALL)
        SELECT e.source, e.pipeline_run_id, e.first_at, json_extract_string(e.context, '$.feed'), sha256(e.body),
               coalesce(f.fr, false)
        FROM e JOIN s USING (source) LEFT JOIN f USING (source, pipeline_run_id, try_number)
        WHERE e.try_number = e.eff AND s.shape = 'rss'
    """).fetchall()
    runs_: dict[tuple, dict] = {}
    for source, run, first_at, feed, sha, fr in rows:
        r = runs_.setdefault((source, run), {"at": first_at, "feeds": {}, "fr": fr})
        r["feeds"][feed] = sha
    expected, applied = {}, {}
    for (source, run), r in sorted(runs_.items(), key=lambda kv: (kv[0][0], kv[1]["at"], kv[0][1])):
        known = applied.setdefault(source, {})
        changed = sorted(f for f, sha in r["feeds"].items() if known.get(f) != sha)
        decision = "not_modified" if not changed and not r["fr"] else "fetched"
        expected[(source, run)] = (len(r["feeds"]), changed, decision)
        if ok.get((source, run)):
            known.update(r["feeds"])
    got = {
        (r["source"], r["pipeline_run_id"]): (r["feeds"], r["changed_feeds"], r["decision"])
        for r in catalog.multi_feed_change(spark, base).collect()
    }
    assert got == expected
