"""End-to-end laws of the ingest jobs on the smallest landed tables."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from feedlake import catalog
from feedlake.plans.context import RunHistory
from feedlake.sources.landed import TABLES, Landed


@pytest.fixture(scope="module")
def split_tables(data_dir, tmp_path_factory):
    """The sf0.001 tables with responses and stage events split into several files, out of order."""
    src = os.path.join(data_dir, "sf0.001")
    dst = tmp_path_factory.mktemp("landed")
    for name in TABLES:
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        if name in ("responses", "stage_events", "attempts"):
            folder = dst / f"{name}.parquet"
            folder.mkdir()
            order = sorted(range(table.num_rows), key=lambda i: (i * 7919) % table.num_rows)
            table = table.take(order)
            step = max(1, table.num_rows // 4)
            for part, start in enumerate(range(0, table.num_rows, step)):
                pq.write_table(table.slice(start, step), folder / f"part-{part:03d}.parquet")
        else:
            pq.write_table(table, dst / f"{name}.parquet")
    return str(dst)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_archive_rebuild_matches_responses(spark, split_tables):
    built = catalog.bronze_build(spark, split_tables)
    rebuilt = catalog.rebuild_from_archive(spark, split_tables)
    assert rows(built) == rows(rebuilt)


def test_replay_versions_count_loaded_and_unchanged(spark, split_tables):
    out = catalog.history_replay(spark, split_tables).collect()
    assert len(out) == 40
    for r in out:
        assert r["version"] == r["runs_loaded"] + r["runs_not_modified"]


def test_novelty_law(spark, split_tables):
    for r in catalog.new_vs_seen(spark, split_tables).collect():
        assert r["new_records"] + r["previously_seen_records"] == r["distinct_ids"]


def test_cursor_records_only_on_kept_pages(spark, split_tables):
    h = RunHistory(Landed(spark, split_tables))
    kept = {(r["source"], r["pipeline_run_id"]): r["records_kept"] for r in h.sweeps.collect()}
    built = catalog.bronze_build(spark, split_tables).groupBy("_source", "_pipeline_run_id").count().collect()
    for r in built:
        key = (r["_source"], r["_pipeline_run_id"])
        if key in kept:
            assert r["count"] == kept[key]
