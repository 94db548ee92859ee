"""Successive passes over one lake: drifting fields, shared slugs, and passes that stop midway."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import json

import pytest
from conftest import T0, Tables, accepted_attempts, response
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from feedlake.operators import metrics, schema
from feedlake.operators.lake import RECORD_COLUMNS
from feedlake.plans import sql
from feedlake.sources import bronze


def job_page(run, pay, hours=0, ids=("a", "b")):
    """A counted feed's response whose jobs have a provider field named like a folder column."""
    items = [{"id": i, "title": "t", "publication_date": "d", "pay": pay, "source": "partner"} for i in ids]
    return response("counted_feed", run, json.dumps({"job-count": len(items), "jobs": items}), fetched_at=T0 + dt.timedelta(hours=hours))


def tables(spark, rows):
    return Tables(spark, rows, attempts=accepted_attempts(rows))


def test_types_merge_alike_however_records_are_spread(spark, monkeypatch):
    monkeypatch.setattr(schema, "HELD_FIELDS", 3)
    # Each record brings a key of its own inside "extra".
    records = [{"pay": i if i % 2 else i / 4, "note": None if i < 90 else "n", "mixed": "x" if i == 50 else i, "extra": {f"k{i:02}": i}} for i in range(100)]
    rows = spark.createDataFrame([("s", json.dumps(r)) for r in records] + [("s", None), (None, '{"a": []}')], "source string, record string")
    struct = "STRUCT<" + ", ".join(f"`k{i:02}`: BIGINT" for i in range(100)) + ">"
    want = {("s", "pay", "DOUBLE", False), ("s", "note", "STRING", False), ("s", "mixed", "STRING", True), ("s", "extra", struct, False), (None, "a", "ARRAY<STRING>", False)}
    for parts in (1, 7):
        assert set(map(tuple, schema.source_field_types(rows.repartition(parts)).collect())) == want


def test_columns_of_different_types_are_read_as_one(spark):
    old = spark.sql("SELECT 1L AS n, named_struct('a', 1L) AS s, array(named_struct('x', 1L)) AS l, array(1L) AS t, true AS b")
    new = spark.sql("SELECT 0.5D AS N, named_struct('a', 2.5D, 'b', 'new') AS s, array(named_struct('y', 2L)) AS l, 'text' AS t")
    rows = schema.union_typed([old, new, old.select("n", F.lit(None).cast("struct<a:bigint>").alias("s"))])
    assert [row.asDict(recursive=True) for row in rows.collect()] == [
        {"n": 1.0, "s": {"a": 1.0, "b": None}, "l": [{"x": 1, "y": None}], "t": "[1]", "b": True},
        {"n": 0.5, "s": {"a": 2.5, "b": "new"}, "l": [{"x": None, "y": 2}], "t": "text", "b": None},
        {"n": 1.0, "s": None, "l": None, "t": None, "b": None},
    ]


def test_row_numbers_have_no_gaps_or_repeats(spark):
    rows = spark.range(20_000).select((F.col("id") * 7919 % 20_000).alias("v"), F.rand(3).alias("noise"))
    ranked = metrics.global_row_number(rows, [F.col("v").desc()], "rank")
    assert ranked.where("rank <> 20000 - v").count() == 0 and ranked.count() == 20_000


def test_every_http_date_form_gives_seconds(spark):
    forms = ["Sun, 06 Nov 1994 08:49:37 GMT", "Sunday, 06-Nov-94 08:49:37 GMT", "Sun Nov  6 08:49:37 1994"]
    at = dt.datetime(1994, 11, 6, 8, 49, 7)
    df = spark.createDataFrame([(f, at) for f in forms], "value string, at timestamp")
    seconds = df.select(metrics.retry_after_seconds(F.col("value"), F.col("at"))).collect()
    assert [r[0] for r in seconds] == [30.0] * 3


def written_modes(monkeypatch):
    """Records how folders are written from now on: added, or replaced one after another."""
    modes, mode = [], DataFrameWriter.mode
    monkeypatch.setattr(DataFrameWriter, "mode", lambda self, how: (modes.append(how) if how else None) or mode(self, how))
    return modes


def test_rows_kept_by_day_make_one_file_for_each_day(spark, tmp_path):
    rows = spark.range(60, numPartitions=6).selectExpr("'s' AS source", "string(id) AS id", "date_add(DATE'2026-09-01', int(id % 3)) AS ingestion_date")
    for _ in range(2):
        bronze.append_new(rows, str(tmp_path), "kept", rows.schema, ["id"], ["source", "ingestion_date"])
    assert len(list(tmp_path.rglob("*.parquet"))) == 3 and spark.read.parquet(str(tmp_path / "kept")).count() == 60


def test_sql_views_of_committed_runs_need_no_folder_for_each_run(spark, tmp_path):
    rows = [job_page(f"run{n}", n, hours=24 * n) for n in range(1, 4)]
    manifests = [("k", row[0], row[1], row[2], row[3], 1, "snapshot", row[11] + dt.timedelta(hours=1), "r") for row in rows]
    sql.register_views(spark, Tables(spark, rows, manifests=manifests), str(tmp_path))
    assert {file.parent.name for file in (tmp_path / "bronze").rglob("*.parquet")} == {"source=counted_feed"}
    seen = spark.sql("SELECT DISTINCT _pipeline_run_id, _ingestion_date FROM bronze_counted_feed").collect()
    assert {(row[0], row[1].day) for row in seen} == {("run1", 26), ("run2", 27), ("run3", 28)}
