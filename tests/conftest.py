"""Shared fixtures: one local Spark session, the test-data folder, row builders."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import time

import pytest
from pyspark.sql import SparkSession

from feedlake.session import SESSION_SETTINGS, ship_package

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("feedlake-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(scratch))
    )
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(scratch / "rdd"))
    ship_package(session)
    yield session
    session.stop()


RESPONSE_DDL = (
    "source string, pipeline_run_id string, ingestion_date date, try_number int, seq int, context string, "
    "method string, url string, request_headers map<string,string>, status int, "
    "response_headers map<string,string>, fetched_at timestamp, elapsed_ms int, attempts int, body binary, "
    "body_bytes bigint, body_sha256 string, landed_at timestamp"
)
SOURCE_DDL = (
    "source string, shape string, mode string, endpoint string, id_fields array<string>, "
    "required_fields array<string>, feeds array<string>, page_limit int, max_pages int, "
    "initial_lookback_hours int, overlap_seconds int, enabled boolean, added_at timestamp"
)
ATTEMPT_DDL = (
    "attempt_id bigint, source string, pipeline_run_id string, try_number int, seq int, attempt int, "
    "method string, url string, requested_at timestamp, status int, error_type string, retry_after string, "
    "elapsed_ms int, body_bytes bigint"
)
RUN_REQUEST_DDL = (
    "pipeline_run_id string, source string, ingestion_date date, try_number int, trigger string, "
    "run_after timestamp, queued_at timestamp, full_refresh boolean, conf string"
)
EVENT_DDL = (
    "event_id bigint, source string, pipeline_run_id string, ingestion_date date, stage string, try_number int, "
    "status string, at timestamp, fields string, error struct<type:string,message:string,retryable:boolean>"
)
MANIFEST_DDL = (
    "manifest_key string, source string, pipeline_run_id string, ingestion_date date, try_number int, "
    "manifest_version int, mode string, committed_at timestamp, records_key string"
)

T0 = dt.datetime(2026, 9, 25, 6, 0, 0)

# Feed configurations made up for the tests.
SOURCES = [
    ("cursor_feed", "cursor_json", "incremental", "https://api.cursor.example/jobs", ["guid"],
     ["guid", "pubDate", "title"], None, 20, 5, 48, 3600, True, T0),
    ("notice_feed", "notice_array", "snapshot", "https://notice.example/api", ["id"],
     ["id", "epoch", "position"], None, None, None, None, None, True, T0),
    ("counted_feed", "counted_envelope", "snapshot", "https://counted.example/api", ["id"],
     ["id", "publication_date", "title"], None, None, None, None, None, True, T0),
    ("rss_feed", "rss", "snapshot", "https://rss.example/categories", ["guid", "link"],
     ["guid", "title", "pubDate"], ["design", "product"], None, None, None, None, True, T0),
    ("off_feed", "notice_array", "snapshot", "https://off.example/api", ["id"], ["id"],
     None, None, None, None, None, False, T0),
]


def response(source, run, body, *, seq=1, try_number=1, status=200, context=None, headers=None,
             request_headers=None, fetched_at=None, landed_at=None, sha=None, day=None):
    """One landed response row; the hash defaults to the body's own."""
    data = body.encode("utf-8") if isinstance(body, str) else body
    fetched = fetched_at or T0
    return (
        source, run, day or fetched.date(), try_number, seq,
        json.dumps(context if context is not None else {"page": seq}, sort_keys=True),
        "GET", f"https://{source}.example/{seq}", request_headers or {}, status,
        headers if headers is not None else {"Content-Type": "application/json"},
        fetched, 100, 1, bytearray(data), len(data),
        sha if sha is not None else hashlib.sha256(data).hexdigest(),
        landed_at or fetched + dt.timedelta(minutes=1),
    )


class Tables:
    """Landed tables built in memory, exposed like a table folder."""

    def __init__(self, spark, responses=(), attempts=(), run_requests=(), events=(), manifests=(), sources=None):
        self.spark = spark
        self.base = "<memory>"
        self._frames = {
            "sources": spark.createDataFrame(sources or SOURCES, SOURCE_DDL),
            "responses": spark.createDataFrame(list(responses), RESPONSE_DDL),
            "attempts": spark.createDataFrame(list(attempts), ATTEMPT_DDL),
            "run_requests": spark.createDataFrame(list(run_requests), RUN_REQUEST_DDL),
            "stage_events": spark.createDataFrame(list(events), EVENT_DDL),
            "run_manifests": spark.createDataFrame(list(manifests), MANIFEST_DDL),
        }

    def table(self, name):
        return self._frames[name]

    sources = property(lambda self: self._frames["sources"])
    responses = property(lambda self: self._frames["responses"])
    attempts = property(lambda self: self._frames["attempts"])
    run_requests = property(lambda self: self._frames["run_requests"])
    stage_events = property(lambda self: self._frames["stage_events"])
    run_manifests = property(lambda self: self._frames["run_manifests"])


def accepted_attempts(rows):
    """One accepted attempt per response row, so archive reconciliation balances."""
    out = []
    for i, r in enumerate(rows):
        out.append((i + 1, r[0], r[1], r[3], r[4], 1, "GET", r[7], r[11], r[9], None, None, 100, r[15]))
    return out
