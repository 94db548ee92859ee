"""Stage-event folds, attempt outcomes and the response archive."""

from __future__ import annotations

import datetime as dt
import json

from conftest import T0, Tables, response

from feedlake.operators import metrics


def ev(event_id, status, fields, stage="extract", error=None, minutes=0):
    return (event_id, "notice_feed", "r1", T0.date(), stage, 1, status, T0 + dt.timedelta(minutes=minutes),
            json.dumps(fields), error)


def test_metrics_fold_keeps_success_and_explicit_nulls(spark):
    events = [
        ev(1, "running", {}),
        ev(2, "up_for_retry", {"requests_made": 3, "error": {"type": "ReadTimeout"}}, minutes=1,
           error=("ReadTimeout", "slow", True)),
        ev(3, "succeeded", {"requests_made": 5, "error": None, "records_received": 9}, minutes=2),
        ev(3, "succeeded", {"requests_made": 5, "error": None, "records_received": 9}, minutes=2),
        ev(4, "running", {"records_received": None}, stage="validate", minutes=3),
    ]
    t = Tables(spark, events=events)
    row = metrics.source_run_metrics(t.stage_events).first()
    assert row["status"] == "succeeded" and row["stage"] == "validate"
    assert row["requests_made"] == 5 and row["records_received"] is None and row["error_type"] is None
    assert row["events"] == 4 and row["duration_seconds"] == 180.0


def test_failure_ledger_marks_latest_terminal(spark):
    long_message = "x" * 5000
    events = [
        ev(1, "failed", {}, error=("ValidationError", long_message, False)),
        ev(2, "up_for_retry", {}, error=("TransientHttpError", "503", True)),
        ev(3, "failed", {}, error=("PersistenceError", "torn", True)),
    ]
    rows = {r["event_id"]: r for r in metrics.failure_ledger(Tables(spark, events=events).stage_events).collect()}
    assert len(rows[1]["message"]) == 2000 and not rows[1]["latest_for_source"]
    assert rows[3]["latest_for_source"] and rows[3]["is_terminal"] and not rows[2]["is_terminal"]


def test_request_outcomes_and_retry_after(spark):
    at = T0

    def attempt(i, status, error=None, retry=None, seq=1):
        return (i, "counted_feed", "r1", 1, seq, i, "GET", "u", at, status, error, retry, 10, None)

    attempts = [
        attempt(1, 429, retry="12"),
        attempt(2, 429, retry=(at + dt.timedelta(seconds=30)).strftime("%a, %d %b %Y %H:%M:%S GMT")),
        attempt(3, 429, retry="junk"),
        attempt(4, 429, retry="600"),
        attempt(5, None, error="ConnectError"),
        attempt(6, 404),
        attempt(7, 522),
        attempt(8, 304),
        attempt(9, 304, seq=2),
        attempt(10, 200),
    ]
    responses = [response("counted_feed", "r1", b"", seq=2, status=304, request_headers={"IF-NONE-MATCH": "e"})]
    t = Tables(spark, responses, attempts=attempts)
    out = {r["attempt_id"]: r for r in metrics.request_outcomes(t.attempts, t.responses).collect()}
    assert [out[i]["retry_after_seconds"] for i in (1, 2, 3)] == [12.0, 30.0, None]
    assert [out[i]["outcome"] for i in range(1, 11)] == [
        "rate_limited", "rate_limited", "rate_limited", "deferred", "transient", "permanent", "transient",
        "permanent", "accepted", "accepted",
    ]


def test_upsert_replaces_keys_in_touched_partitions_only(spark, tmp_path):
    from feedlake.sources import bronze

    lake = str(tmp_path / "lake")
    first = spark.createDataFrame([("a", "r1", 1), ("a", "r2", 2), ("b", "r3", 3)], "source string, run string, v int")
    bronze.upsert(first, lake, "t", ["source", "run"], ["source"])
    second = spark.createDataFrame([("a", "r2", 20), ("a", "r4", 4)], "source string, run string, v int")
    bronze.upsert(second, lake, "t", ["source", "run"], ["source"])
    bronze.upsert(second, lake, "t", ["source", "run"], ["source"])
    got = sorted(tuple(r) for r in spark.read.parquet(f"{lake}/t").select("source", "run", "v").collect())
    assert got == [("a", "r1", 1), ("a", "r2", 20), ("a", "r4", 4), ("b", "r3", 3)]


def test_run_slug(spark):
    from pyspark.sql import functions as F

    from feedlake.functions.columns import run_slug

    ids = ["scheduled__2026-09-25T06:00:00+00:00", "::", "a b", "_x_"]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = [r[0] for r in df.select(run_slug(F.col("id"))).collect()]
    assert got == ["scheduled__2026-09-25T06_00_00_00_00", "run", "a_b", "x"]
