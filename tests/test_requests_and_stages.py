"""Retry chains, stage attempts, reserved fields and fetch plans on small made-up logs."""

from __future__ import annotations

import datetime as dt
import json

from conftest import EVENT_DDL, T0, Tables, response

from feedlake import catalog
from feedlake.operators import metrics, quality


def seconds(n):
    return T0 + dt.timedelta(seconds=n)


def test_retry_chain_adds_waits_by_cause(spark):
    rows = [
        (1, 1, 0, 503, None), (2, 2, 1.5, 429, "7"), (3, 3, 9, 429, "500"), (4, 4, 8, 200, None),
    ]
    attempts = [(n, "notice_feed", "r", 1, 1, at, "GET", "u", seconds(when), status, None, after, 5, 0) for n, at, when, status, after in rows]
    attempts.append((9, "notice_feed", "r", 1, 2, 1, "GET", "u", T0, 200, None, None, 5, 0))
    tables = Tables(spark, attempts=attempts)
    found = {row["seq"]: tuple(row)[4:] for row in metrics.retry_chains(metrics.request_outcomes(tables.attempts, tables.responses, keep=("requested_at",))).collect()}
    assert found[1] == (4, [1, 2, 3, 4], ["transient", "rate_limited", "deferred", "accepted"], [1.5, 7.5, -1.0], "accepted", 8.0, 6.5, 1.5)
    assert found[2] == (1, [9], ["accepted"], [], "accepted", 0.0, 0.0, 0.0)


def test_stage_attempts_pair_starts_with_ends(spark):
    error = ("Timeout", "é" * 3000, True)
    rows = [
        (1, "extract", 1, "running", 0, None), (2, "extract", 1, "up_for_retry", 10, error), (3, "extract", 2, "running", 40, None),
        (4, "extract", 2, "succeeded", 45.5, None), (4, "extract", 2, "succeeded", 45.5, None), (5, "validate", 2, "running", 50, None), (6, "commit_state", 2, "failed", 60, None),
    ]
    events = [(n, "s", "r", T0.date(), stage, attempt, status, seconds(at), "{}", fault) for n, stage, attempt, status, at, fault in rows]
    frame = spark.createDataFrame(events, EVENT_DDL)
    attempts = metrics.stage_attempts(frame)
    found = {(row["stage"], row["try_number"]): row for row in attempts.collect()}
    first, second, open_, headless = (found[key] for key in (("extract", 1), ("extract", 2), ("validate", 2), ("commit_state", 2)))
    assert (first["position"], first["status"], first["duration_seconds"], first["retry_wait_seconds"]) == (1, "up_for_retry", 10.0, None)
    assert (first["error_type"], first["error_message"], first["retryable"]) == ("Timeout", "é" * 2000, True)
    assert (second["position"], second["duration_seconds"], second["retry_wait_seconds"], second["error_type"]) == (2, 5.5, 30.0, None)
    assert (open_["status"], open_["ended_at"], open_["duration_seconds"]) == ("running", None, None)
    assert (headless["started_at"], headless["ended_at"], headless["duration_seconds"]) == (None, seconds(60), None)
    stored = metrics.with_stage_attempts(metrics.source_run_metrics(frame), attempts).first()
    assert [(a["stage"], a["try_number"]) for a in stored["attempts"]] == [("extract", 1), ("extract", 2), ("validate", 2), ("commit_state", 2)]


def test_reserved_fields_count_at_the_top_level_only(spark):
    jobs = [{"id": 1, "_source": None}, {"id": 2, "_source": 1, "_record_index": 2}, {"id": 3, "x": {"_source": 1}}, {"id": 4, "_Source": 1}, {"id": 5, "note": '"_source"'}]
    tables = Tables(spark, [response("notice_feed", "r", json.dumps(jobs)), response("notice_feed", "clean", '[{"id": 1}]')])
    found = quality.reserved_field_check(catalog.effective_records(catalog.effective_pages(tables))).collect()
    assert [tuple(row) for row in found] == [("notice_feed", "r", ["_record_index", "_source"], 2)]
