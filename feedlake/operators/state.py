"""Source state: optimistic commits of runs, the latest state per source and its overview.

A run reads the source state when it starts and may apply only if nobody
applied another run in between. Whether a run applies depends on which
earlier runs applied, so the decision is an ``ordered_fold`` with O(1) state
per source (time of the last applied commit, version). The version a run
read is then an as-of lookup done with ``carry_last``.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators.history import carry_last, ordered_fold
from feedlake.operators.metrics import distinct_events

COMMIT_SCHEMA = "source string, pipeline_run_id string, committed_at timestamp, read_at timestamp, outcome string, version_after long"


def _commit_fold(rows: Iterator[tuple]) -> Iterator[tuple]:
    last_commit: dict[str, object] = {}
    version: dict[str, int] = {}
    applied_runs: dict[str, str] = {}
    for row in rows:
        src = row.source
        prev = last_commit.get(src)
        if applied_runs.get(src) == row.pipeline_run_id:
            outcome = "already_applied"
        elif prev is None or prev < row.read_at:
            outcome = "applied"
            last_commit[src] = row.committed_at
            version[src] = version.get(src, 0) + 1
            applied_runs[src] = row.pipeline_run_id
        else:
            outcome = "stale_skipped"
        yield (src, row.pipeline_run_id, row.committed_at, row.read_at, outcome, version.get(src, 0))


def read_times(manifests: DataFrame, responses: DataFrame) -> DataFrame:
    """Each committed run with the time it read state: first fetch of its manifest try."""
    first = responses.groupBy("source", "pipeline_run_id", "try_number").agg(F.min("fetched_at").alias("_first"))
    m = manifests.select("source", "pipeline_run_id", "try_number", "committed_at").dropDuplicates(
        ["source", "pipeline_run_id"]
    )
    return m.join(first, ["source", "pipeline_run_id", "try_number"], "left").select(
        "source", "pipeline_run_id", "committed_at", F.coalesce("_first", "committed_at").alias("read_at")
    )


def state_commit(reads: DataFrame) -> DataFrame:
    """Apply committed runs in commit order: applied, stale_skipped or already_applied."""
    folded = ordered_fold(reads, ["source"], ["committed_at", "pipeline_run_id"], _commit_fold, COMMIT_SCHEMA)
    folded = folded.cache()
    # version_at_read: versions of applied runs committed strictly before the read time.
    sets = folded.where(F.col("outcome") == "applied").select(
        "source", F.col("committed_at").alias("_t"), F.lit(1).alias("_kind"),
        F.col("pipeline_run_id").alias("_run"), F.col("version_after").alias("_v"),
    )
    asks = folded.select(
        "source", F.col("read_at").alias("_t"), F.lit(0).alias("_kind"),
        F.col("pipeline_run_id").alias("_run"), F.lit(None).cast("long").alias("_v"),
    )
    looked = carry_last(
        sets.unionByName(asks), ["source"], ["_t", "_kind", "_run"], F.col("_v"), "_at_read", F.to_date("_t")
    ).where(F.col("_kind") == 0)
    looked = looked.select("source", F.col("_run").alias("pipeline_run_id"), F.coalesce("_at_read", F.lit(0)).alias("version_at_read"))
    return folded.join(looked, ["source", "pipeline_run_id"], "left").select(
        "source", "pipeline_run_id", "committed_at", F.col("version_at_read").cast("bigint"), "outcome",
        F.col("version_after").cast("bigint"),
    )


def current_state(sources: DataFrame, commits: DataFrame, events: DataFrame) -> DataFrame:
    applied = commits.where(F.col("outcome") == "applied").groupBy("source").agg(
        F.count(F.lit(1)).alias("version"),
        F.max_by("pipeline_run_id", F.struct("committed_at", "pipeline_run_id")).alias("last_successful_run_id"),
        F.max("committed_at").alias("_last_applied_at"),
    )
    ev = distinct_events(events)
    attempted = ev.groupBy("source").agg(F.max_by("pipeline_run_id", "event_id").alias("last_attempted_run_id"))
    failed = (
        ev.where(F.col("status") == "failed")
        .groupBy("source")
        .agg(F.max_by(F.struct(F.col("error.type").alias("t"), F.col("at")), "event_id").alias("_f"))
    )
    s = (
        sources.select("source")
        .join(applied, "source", "left")
        .join(attempted, "source", "left")
        .join(failed, "source", "left")
    )
    never = F.col("last_attempted_run_id").isNull() & F.col("version").isNull()
    is_failed = F.col("_f").isNotNull() & (F.col("_last_applied_at").isNull() | (F.col("_f.at") > F.col("_last_applied_at")))
    status = F.when(never, "never_run").when(is_failed, "failed").otherwise("succeeded")
    return s.select(
        "source",
        status.alias("status"),
        F.coalesce("version", F.lit(0)).cast("bigint").alias("version"),
        "last_attempted_run_id",
        "last_successful_run_id",
        F.col("last_successful_run_id").alias("last_bronze_run_id"),
        F.col("_f.t").alias("last_error_type"),
        F.col("_f.at").alias("last_error_at"),
    )


def _json(struct_col) -> F.Column:
    return F.to_json(struct_col, {"ignoreNullFields": "false"})


def state_overview(
    sources: DataFrame,
    current: DataFrame,
    sweep_state: DataFrame,
    validators: DataFrame,
    snapshots: DataFrame,
    feed_state: DataFrame,
    run_sources: DataFrame,
) -> DataFrame:
    """Status, version and incremental state (as JSON text) of every configured source."""
    s = (
        sources.select("source", "shape")
        .join(current.select("source", "status", "version", "last_successful_run_id"), "source", "left")
        .join(sweep_state, "source", "left")
        .join(validators.withColumnRenamed("content_sha256", "_v_sha"), "source", "left")
        .join(snapshots.withColumnRenamed("content_sha256", "_s_sha"), "source", "left")
        .join(feed_state, "source", "left")
        .join(run_sources.withColumn("_has_runs", F.lit(True)), "source", "left")
    )
    shape = F.col("shape")
    incremental = (
        F.when(F.col("_has_runs").isNull(), F.lit("{}"))
        .when(shape == "cursor_json", _json(F.struct("watermark", "cursor", "high_mark")))
        .when(
            shape == "counted_envelope",
            _json(F.struct("etag", "last_modified", F.col("_v_sha").alias("content_sha256"))),
        )
        .when(shape == "notice_array", _json(F.struct(F.col("_s_sha").alias("content_sha256"))))
        .when(
            shape == "rss",
            _json(F.struct(F.coalesce("feeds", F.create_map().cast("map<string,string>")).alias("feed_sha256"))),
        )
        .otherwise(F.lit("{}"))
    )
    return s.select("source", "status", "version", "last_successful_run_id", incremental.alias("incremental"))

