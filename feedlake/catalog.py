"""Named jobs over a folder of landed tables.

Each function takes a Spark session and the folder holding the landed tables
(``sources``, ``run_requests``, ``responses``, ``attempts``, ``stage_events``,
``run_manifests``) and returns the job's result as a DataFrame. Jobs that
write (archives, bronze tables, manifests, state) write under a fresh folder
inside the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions.columns import LINEAGE_COLUMNS
from feedlake.operators import changes, lake, metrics, parse, postings, quality, runs, schema, state, sweep
from feedlake.plans import ingest, sql
from feedlake.streaming import jobs
from feedlake.plans.context import RunHistory
from feedlake.session import configure, fresh_dir, materialize
from feedlake.sources import archive, bronze
from feedlake.sources.landed import Landed

DEFAULT_SOURCE = "himalayas"
DEFAULT_AS_OF = dt.date(2026, 9, 5)


def _landed(spark: SparkSession, base: str) -> Landed:
    configure(spark)
    return Landed(spark, base)


_HISTORIES: dict[tuple, RunHistory] = {}


def _fingerprint(landed: Landed) -> tuple:
    """Number, sizes, names and modification times of a table folder's files, on any file system."""
    files = landed.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landed.base)
    facts = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.agg(F.count("*"), F.sum("length"), F.sum(facts)).first())


def _history(landed: Landed) -> RunHistory:
    """The per-run frames of a table folder, shared by the jobs of one application.

    Jobs over the same, unchanged folder reuse the checkpointed pages,
    checks and decisions instead of parsing every body again.
    """
    if type(landed) is not Landed:
        return RunHistory(landed)
    key = (landed.spark.sparkContext.applicationId, landed.base, _fingerprint(landed))
    if key not in _HISTORIES:
        _HISTORIES[key] = RunHistory(landed)
    return _HISTORIES[key]


def effective_pages(landed: Landed, source: str | None = None) -> DataFrame:
    """Gated pages of every run's effective try (optionally of one source)."""
    responses = landed.responses
    if source is not None:
        responses = responses.where(F.col("source") == source)
    distinct = runs.distinct_responses(responses)
    return parse.gate_pages(parse.with_shape(runs.effective_responses(distinct), landed.sources))


def all_pages(landed: Landed, shape: str | None = None) -> DataFrame:
    """Gated pages of every landed try, repeats removed (optionally of one feed shape)."""
    shaped = parse.with_shape(runs.distinct_responses(landed.responses), landed.sources)
    if shape is not None:
        shaped = shaped.where(F.col("shape") == shape)
    return parse.gate_pages(shaped)


def effective_records(pages: DataFrame) -> DataFrame:
    """Records of the given pages with the columns lineage and the checks need."""
    return parse.explode_records(
        pages, "ingestion_date", "fetched_at", "url", "context", "shape", "required_fields"
    )


def _committed(landed: Landed, source: str | None = None, **narrow) -> DataFrame:
    return lake.committed_records(landed.responses, landed.run_manifests, landed.sources, source, **narrow)


# --- committed lake and its reports -------------------------------------------------


def committed_scan(spark: SparkSession, base: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Bronze records of one source's committed runs, with lineage and record text."""
    return _committed(_landed(spark, base), source)


def bronze_all(spark: SparkSession, base: str) -> DataFrame:
    """Lineage columns of every source's committed records."""
    return lake.bronze_all(_committed(_landed(spark, base)))


def records_per_source(spark: SparkSession, base: str) -> DataFrame:
    """Committed records and exact distinct job IDs per source."""
    return lake.records_per_source(lake.bronze_all(_committed(_landed(spark, base))))


def approx_distinct_jobs(spark: SparkSession, base: str) -> DataFrame:
    """Committed records per source with a HyperLogLog estimate of distinct job IDs (about 1% standard error)."""
    return lake.approx_distinct_jobs(lake.bronze_all(_committed(_landed(spark, base))))


def records_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Committed records per source and ingestion date, newest date first."""
    return lake.records_per_day(lake.bronze_all(_committed(_landed(spark, base))))


def yesterday_counts(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Committed records per source on the day before ``as_of``."""
    day = as_of - dt.timedelta(days=1)
    return lake.day_counts(lake.bronze_all(_committed(_landed(spark, base), day=day)), day)


def provider_preview(spark: SparkSession, base: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """The first 20 committed records of a cursor feed in provider fields, publication time as a timestamp."""
    return lake.provider_preview(_committed(_landed(spark, base), source))


def top_by_field(
    spark: SparkSession, base: str, source: str = "remoteok", field: str = "position", k: int = 10
) -> DataFrame:
    """The top k committed records of a feed by one provider string field."""
    return lake.top_by_field(_committed(_landed(spark, base), source), field, k)


def ids_in_run(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Job IDs of one run across sources (default: the smallest committed run ID)."""
    landed = _landed(spark, base)
    if run_id is None:
        run_id = landed.run_manifests.agg(F.min("pipeline_run_id")).first()[0]
    return lake.ids_in_run(lake.bronze_all(_committed(landed, run_id=run_id)), run_id)


def run_profile(spark: SparkSession, base: str) -> DataFrame:
    """Records per committed run by ID presence and the JSON type of the ID field, to spot provider changes."""
    landed = _landed(spark, base)
    return lake.run_profile(_committed(landed), landed.sources)


def manifest_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Where each committed run lives, its record count, and the total per ingestion date."""
    landed = _landed(spark, base)
    return lake.manifest_inventory(landed.run_manifests, lake.bronze_all(_committed(landed)))


def new_vs_seen(spark: SparkSession, base: str) -> DataFrame:
    """Each committed run's distinct job IDs split into new ones and ones committed earlier for its source."""
    landed = _landed(spark, base)
    return lake.new_vs_seen(_committed(landed), landed.run_manifests)


def posting_lifetimes(spark: SparkSession, base: str) -> DataFrame:
    """Per job ID and source: first and last committed run, and how many runs and records held it."""
    landed = _landed(spark, base)
    return lake.posting_lifetimes(_committed(landed), landed.run_manifests)


def unified_postings(spark: SparkSession, base: str) -> DataFrame:
    """The latest version of every posting of every feed in common fields; also written as a table.

    Committed runs are kept in a lake with typed provider columns, which the postings are read from.
    """
    landed = _landed(spark, base)
    path = _lake(spark, "postings")
    bronze.write_bronze(spark, materialize(_committed(landed)), landed.sources, path, by_run=False)
    found = postings.unified_postings(spark, path, landed.sources, landed.run_manifests)
    found.write.parquet(bronze.table_path(path, "postings"))
    return spark.read.schema(found.schema).parquet(bronze.table_path(path, "postings"))


def cross_feed_jobs(spark: SparkSession, base: str) -> DataFrame:
    """Jobs that several feeds offer by the same company and title, with the posting to show."""
    return postings.cross_feed_jobs(unified_postings(spark, base))


def posting_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each posting with the time it was valid; also written as a table."""
    landed = _landed(spark, base)
    pages = materialize(lake.committed_pages(landed.responses, landed.run_manifests, landed.sources).drop("body"))
    listings = postings.complete_listings(pages, landed.sources, landed.run_manifests)
    found = postings.posting_history(lake.page_records(pages), listings)
    path = bronze.table_path(_lake(spark, "history"), "posting_history")
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def source_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Per configured feed: last commit, runs waiting for one, hours since the last commit."""
    landed = _landed(spark, base)
    return lake.source_freshness(landed.sources, landed.run_manifests, landed.responses)


# --- parsing --------------------------------------------------------------------


def response_gate(spark: SparkSession, base: str) -> DataFrame:
    """Every landed response labelled ok, not_modified, format_error or schema_error, with a reason."""
    pages = all_pages(_landed(spark, base))
    return pages.select(*runs.RESPONSE_KEY, "gate", "reason")


def _explode_shape(spark: SparkSession, base: str, shape: str) -> DataFrame:
    pages = all_pages(_landed(spark, base), shape)
    pages = pages.withColumn("page_records", F.size("records"))
    return parse.explode_records(
        pages, "next_cursor", "total_count", "updated_at", "job_count", "total_job_count",
        "notice_last_updated", "notice_missing", "context", "channel_title", "channel_ttl", "page_records",
    )


def explode_cursor_pages(spark: SparkSession, base: str) -> DataFrame:
    """One row per job of every usable cursor-paged response, with the page cursor and counters."""
    return _explode_shape(spark, base, "cursor_json").select(
        *runs.RESPONSE_KEY, "record_index", "record", "next_cursor", "total_count", "updated_at"
    )


def explode_notice_array(spark: SparkSession, base: str) -> DataFrame:
    """One row per job of every usable notice-led array, the leading notice dropped."""
    return _explode_shape(spark, base, "notice_array").select(
        *runs.RESPONSE_KEY, "record_index", "record", "notice_last_updated", "notice_missing"
    )


def explode_counted_envelope(spark: SparkSession, base: str) -> DataFrame:
    """One row per job of every usable counted envelope, flagging counts that disagree with the array."""
    df = _explode_shape(spark, base, "counted_envelope")
    mismatch = F.coalesce(F.col("job_count").isNotNull() & (F.col("job_count") != F.col("page_records")), F.lit(False))
    return df.select(
        *runs.RESPONSE_KEY, "record_index", "record", "job_count", "total_job_count", mismatch.alias("count_mismatch")
    )


def explode_rss(spark: SparkSession, base: str) -> DataFrame:
    """One row per item of every usable RSS response, the item mapped to a JSON object, with channel facts."""
    return _explode_shape(spark, base, "rss").select(
        *runs.RESPONSE_KEY,
        "record_index",
        F.get_json_object("context", "$.feed").alias("feed"),
        "channel_title",
        "channel_ttl",
        "record",
    )


def _all_records(spark: SparkSession, base: str) -> DataFrame:
    return parse.explode_records(all_pages(_landed(spark, base)))


def record_identity(spark: SparkSession, base: str) -> DataFrame:
    """The provider job ID of every exploded record, null when it has no usable one."""
    return _all_records(spark, base).select(*runs.RESPONSE_KEY, "record_index", "source_job_id")


def record_fingerprint(spark: SparkSession, base: str) -> DataFrame:
    """The SHA-256 of every exploded record's canonical JSON (key order and spacing do not matter)."""
    return _all_records(spark, base).select(
        *runs.RESPONSE_KEY, "record_index", F.sha2(F.col("record"), 256).alias("record_sha256")
    )


def lineage_rows(spark: SparkSession, base: str) -> DataFrame:
    """The ten lineage columns of every record of each run's effective try."""
    records = effective_records(effective_pages(_landed(spark, base)))
    return parse.lineage_only(parse.lineage(records))


# --- quality ----------------------------------------------------------------------


def archive_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Each effective try's archived responses checked against its attempt log: count, status and body hash."""
    landed = _landed(spark, base)
    distinct = runs.effective_responses(runs.distinct_responses(landed.responses))
    return quality.archive_reconcile(distinct, landed.attempts)


def record_count_check(spark: SparkSession, base: str) -> DataFrame:
    """Per effective try: responses that fail to parse and whether any records came back."""
    return quality.record_count_check(quality.page_facts(effective_pages(_landed(spark, base))))


def empty_feed_check(spark: SparkSession, base: str) -> DataFrame:
    """Per effective try: whether the feed came back empty, by the rule of its shape."""
    return quality.empty_feed_check(quality.page_facts(effective_pages(_landed(spark, base))))


def missing_identity_check(spark: SparkSession, base: str) -> DataFrame:
    """Per effective try: the share of records without a job ID and its level (warning, or error above 5%)."""
    records = effective_records(effective_pages(_landed(spark, base)))
    return quality.missing_identity_check(quality.record_id_facts(records))


def duplicate_id_check(spark: SparkSession, base: str) -> DataFrame:
    """Per effective try: records that repeat a job ID (a warning; duplicates are kept)."""
    records = effective_records(effective_pages(_landed(spark, base)))
    return quality.duplicate_id_check(quality.record_id_facts(records))


def required_fields_check(spark: SparkSession, base: str) -> DataFrame:
    """Per effective try and required field: records missing it, with the same levels as missing IDs."""
    return quality.required_fields_check(effective_records(effective_pages(_landed(spark, base))))


def reserved_field_check(spark: SparkSession, base: str) -> DataFrame:
    """Runs whose records bring a provider field named like a lineage column."""
    return quality.reserved_field_check(effective_records(effective_pages(_landed(spark, base))))


def validation_report(spark: SparkSession, base: str) -> DataFrame:
    """All checks combined per effective try; any error blocks the run from loading."""
    return _history(_landed(spark, base)).validation


# --- requests and stage events -----------------------------------------------------


def request_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Every HTTP attempt labelled accepted, rate_limited, deferred, transient or permanent, Retry-After in seconds."""
    landed = _landed(spark, base)
    return metrics.request_outcomes(landed.attempts, landed.responses)


def retry_chains(spark: SparkSession, base: str) -> DataFrame:
    """Each request's attempts in order, the waits between them and how it ended."""
    landed = _landed(spark, base)
    return metrics.retry_chains(metrics.request_outcomes(landed.attempts, landed.responses, keep=("requested_at",)))


def request_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per try: attempts, retries, received bytes and a histogram by status or exception name."""
    return metrics.request_stats(_landed(spark, base).attempts)


def request_log(spark: SparkSession, base: str) -> DataFrame:
    """One audit row per landed response: URL, status, timing, size, body hash, record count, kept headers."""
    return metrics.request_log(all_pages(_landed(spark, base)))


def latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of request latency per source."""
    return metrics.latency_quantiles(_landed(spark, base).attempts)


def slug_collision_check(spark: SparkSession, base: str) -> DataFrame:
    """Run IDs of one source and date that would share a storage folder."""
    landed = _landed(spark, base)
    return metrics.slug_collisions(landed.run_requests, landed.responses)


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Responses of committed runs that landed only after the commit."""
    landed = _landed(spark, base)
    distinct = runs.distinct_responses(landed.responses.select(*runs.RESPONSE_KEY, "landed_at"))
    return metrics.late_arrivals(distinct, landed.run_manifests)


def source_run_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per-run metrics folded from the stage event log; stored in a metrics table with each run's stage attempts."""
    events = _landed(spark, base).stage_events
    m = materialize(metrics.source_run_metrics(events))
    bronze.upsert(metrics.with_stage_attempts(m, metrics.stage_attempts(events)), _lake(spark, "metrics"), "metrics", runs.RUN, ["source"])
    return m


def stage_attempts(spark: SparkSession, base: str) -> DataFrame:
    """Every attempt of every stage of a run with its duration, outcome and error."""
    return metrics.stage_attempts(_landed(spark, base).stage_events)


def failure_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Every failed or retried stage with its error type, shortened message, retryability and outcome."""
    return metrics.failure_ledger(_landed(spark, base).stage_events)


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per run ID across its sources; written one row per run ID, replacing earlier summaries."""
    landed = _landed(spark, base)
    summary = materialize(metrics.run_summary(landed.run_requests, metrics.source_run_metrics(landed.stage_events)))
    bronze.upsert(summary, _lake(spark, "runs"), "runs", ["pipeline_run_id"], ["ingestion_date"])
    return summary


def run_history(spark: SparkSession, base: str) -> DataFrame:
    """Per-run metrics, latest update first, with the number of succeeded runs."""
    return metrics.run_history(metrics.source_run_metrics(_landed(spark, base).stage_events))


def stuck_runs(spark: SparkSession, base: str) -> DataFrame:
    """Landed runs whose processing started but never committed, with where they stopped."""
    landed = _landed(spark, base)
    distinct = runs.distinct_responses(landed.responses.select(*runs.RESPONSE_KEY, "landed_at"))
    return metrics.stuck_runs(distinct, landed.run_manifests, landed.stage_events)


# --- change detection, sweeps and state ---------------------------------------------


def snapshot_change(spark: SparkSession, base: str) -> DataFrame:
    """Notice-array runs marked not_modified when the body equals the last applied one."""
    return changes.snapshot_change(_history(_landed(spark, base)).facts)


def validator_change(spark: SparkSession, base: str) -> DataFrame:
    """Counted-envelope runs classified 304, unchanged or changed, with validators carried forward."""
    return changes.validator_change(_history(_landed(spark, base)).facts)


def multi_feed_change(spark: SparkSession, base: str) -> DataFrame:
    """RSS runs with the feeds whose body changed since last applied; unchanged runs are not_modified."""
    h = _history(_landed(spark, base))
    return changes.multi_feed_change(h.pages, h.facts)


def watermark_cut(spark: SparkSession, base: str) -> DataFrame:
    """Where each cursor sweep stops (watermark, end of feed or page cap) and which pages it keeps."""
    return sweep.watermark_cut(_history(_landed(spark, base)).sweeps)


def sweep_advance(spark: SparkSession, base: str) -> DataFrame:
    """Each cursor source's watermark, cursor and high mark after every run."""
    return sweep.sweep_advance(_history(_landed(spark, base)).sweeps)


def state_commit(spark: SparkSession, base: str) -> DataFrame:
    """Commit outcomes in commit order; appended to a state log, latest state upserted per source."""
    commits = _history(_landed(spark, base)).commits
    path = _lake(spark, "state")
    bronze.append_new(commits, path, "state_log", commits.schema, runs.RUN)
    latest = commits.groupBy("source").agg(
        F.max_by(F.struct("pipeline_run_id", "committed_at", "version_after"),
                 F.struct("committed_at", "pipeline_run_id")).alias("s")
    ).select("source", "s.pipeline_run_id", "s.committed_at", F.col("s.version_after").alias("version"))
    bronze.upsert(latest, path, "state", ["source"], ["source"])
    return commits


def current_state(spark: SparkSession, base: str) -> DataFrame:
    """The latest state of every configured source: version, last runs and last terminal error."""
    landed = _landed(spark, base)
    h = _history(landed)
    return state.current_state(landed.sources, h.commits, landed.stage_events)


def state_overview(spark: SparkSession, base: str) -> DataFrame:
    """Status, version, last successful run and incremental state (JSON) per configured source."""
    landed = _landed(spark, base)
    h = _history(landed)
    current = state.current_state(landed.sources, h.commits, landed.stage_events)
    return state.state_overview(
        landed.sources,
        current,
        sweep.final_sweep_state(h.sweeps, h.facts),
        changes.last_validators(h.facts),
        changes.last_applied_snapshot(h.facts),
        changes.applied_feed_state(h.pages, h.facts),
        h.facts.select("source").distinct(),
    )


def fetch_plan(spark: SparkSession, base: str, now: dt.datetime | None = None) -> DataFrame:
    """The next requests of every enabled feed, planned from the state that a lake has stored after all landed runs.

    ``now`` defaults to the latest fetch.
    """
    landed = _landed(spark, base)
    path = _lake(spark, "fetch-state")
    ingest.store_state(spark, _history(landed), path)
    now = now or landed.responses.agg(F.max("fetched_at")).first()[0]
    return sweep.fetch_plan(landed.sources, ingest.source_state(spark, path), F.lit(now).cast("timestamp"))


def extraction_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per run's effective try: fetched or not_modified, pages, records, bytes, time span and warnings."""
    landed = _landed(spark, base)
    h = _history(landed)
    return ingest.extraction_summary(h, metrics.request_stats(landed.attempts))


# --- loading, archives and the written lake ------------------------------------------


def _lake(spark: SparkSession, purpose: str) -> str:
    return fresh_dir(spark, purpose)


def bronze_build(spark: SparkSession, base: str) -> DataFrame:
    """Bronze records of every loadable run; also written as typed tables per source."""
    h = _history(_landed(spark, base))
    records = materialize(ingest.bronze_build(h))
    written = ingest.with_own_folder(h, records.select(*lake.RECORD_COLUMNS))
    bronze.write_bronze(spark, written, h.landed.sources, _lake(spark, "bronze-build"))
    return records.select(*lake.RECORD_COLUMNS)


def bronze_write(spark: SparkSession, base: str) -> DataFrame:
    """Write loadable runs as zstd Parquet per source, date and run slug; list what was written."""
    h = _history(_landed(spark, base))
    records = materialize(ingest.with_own_folder(h, ingest.bronze_build(h)))
    path = _lake(spark, "bronze-write")
    bronze.write_bronze(spark, records.select(*lake.RECORD_COLUMNS), h.landed.sources, path)
    per_run = records.groupBy(
        F.col("_source").alias("source"),
        F.col("_pipeline_run_id").alias("pipeline_run_id"),
        F.col("_ingestion_date").alias("ingestion_date"),
    ).agg(F.count(F.lit(1)).alias("rows"))
    return per_run.select("source", "pipeline_run_id", "ingestion_date", bronze.records_key().alias("records_key"), "rows")


def write_verify(spark: SparkSession, base: str) -> DataFrame:
    """Write loadable runs, read them back and compare row counts and digests."""
    h = _history(_landed(spark, base))
    records = materialize(ingest.with_own_folder(h, ingest.bronze_build(h)))
    path = _lake(spark, "write-verify")
    bronze.write_bronze(spark, records.select(*lake.RECORD_COLUMNS), h.landed.sources, path)
    return bronze.verify(records.select(*lake.RECORD_COLUMNS), bronze.read_written(spark, path))


def incremental_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Process every landed, uncommitted run into a fresh lake and return the outcomes."""
    landed = _landed(spark, base)
    path = _lake(spark, "lake")
    pass_id = ingest.incremental_pass(spark, landed, path, history=_history(landed))
    return ingest.pass_outcomes(spark, path, pass_id)


def manifest_build(spark: SparkSession, base: str) -> DataFrame:
    """Manifests written by one incremental pass (one per verified, loaded run)."""
    landed = _landed(spark, base)
    path = _lake(spark, "lake")
    ingest.incremental_pass(spark, landed, path, history=_history(landed))
    return bronze.read_table(spark, path, "manifests", bronze.MANIFEST_SCHEMA).drop("files", "state_version_before", "state_after", "pass_id")


def idempotent_load(spark: SparkSession, base: str) -> DataFrame:
    """Per run: load, skip_committed, skip_not_modified or skip_invalid; loads what it says."""
    landed = _landed(spark, base)
    h = _history(landed)
    actions = ingest.load_actions(h, ingest.extraction_summary(h, metrics.request_stats(landed.attempts))).persist()
    to_load = actions.where(F.col("action") == "load").select(*runs.TRY)
    records = ingest.with_own_folder(h, ingest.bronze_build(h, to_load))
    bronze.write_bronze(spark, records.select(*lake.RECORD_COLUMNS), landed.sources, _lake(spark, "load"))
    return actions


def history_replay(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild a fresh lake from the landed responses alone and report each source's final state."""
    landed = EmptyCommits(_landed(spark, base))
    path = _lake(spark, "replay")
    h = RunHistory(landed)
    pass_id = ingest.incremental_pass(spark, landed, path, history=h)
    outcomes = ingest.pass_outcomes(spark, path, pass_id)
    return ingest.replay_summary(landed.sources, outcomes, h)


def archive_write(spark: SparkSession, base: str) -> DataFrame:
    """Archive every landed response as gzip JSON Lines and return the archive lines."""
    landed = _landed(spark, base)
    lines = archive.archive_lines(runs.distinct_responses(landed.responses)).persist()
    archive.write_archive(lines, _lake(spark, "archive"))
    return lines.select(
        "source", "pipeline_run_id", "ingestion_date", "try_number", "seq", "context",
        F.col("response.status").alias("status"), F.col("response.fetched_at").alias("fetched_at"),
        "body_encoding", F.col("body").alias("body_text"), F.col("response.body_bytes").alias("body_bytes"),
        F.col("response.body_sha256").alias("body_sha256"),
    )


def _written_archive(spark: SparkSession, landed: Landed) -> str:
    path = _lake(spark, "archive")
    archive.write_archive(archive.archive_lines(runs.distinct_responses(landed.responses)), path)
    return path


def archive_scan(spark: SparkSession, base: str) -> DataFrame:
    """Write the archive, read it back to exact bytes and check every body's hash and length."""
    landed = _landed(spark, base)
    path = _written_archive(spark, landed)
    return archive.archive_scan(archive.read_archive(spark, path))


def rebuild_from_archive(spark: SparkSession, base: str) -> DataFrame:
    """Bronze records rebuilt from the written archive instead of the responses table."""
    landed = _landed(spark, base)
    path = _written_archive(spark, landed)
    replayed = ingest.ReplacedResponses(landed, archive.responses_from_archive(archive.read_archive(spark, path)))
    return ingest.bronze_build(RunHistory(replayed)).select(*lake.RECORD_COLUMNS)


def response_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Unusable responses with their reason; also written as a table by source and date."""
    landed = _landed(spark, base)
    # Not cached: Python workers take several times the memory when they parse bodies for a cache.
    rows = materialize(ingest.quarantine(all_pages(landed)))
    path = _lake(spark, "quarantine")
    bronze.append_new(rows, path, "quarantine", ingest.QUARANTINE_SCHEMA, ingest.QUARANTINE_KEYS,
                      ["source", "ingestion_date"])
    return rows


def custom_source(spark: SparkSession, base: str) -> DataFrame:
    """Per source seen in responses: whether it is configured and enabled, and its record count."""
    landed = _landed(spark, base)
    seen = landed.responses.select("source").distinct()
    dim = landed.sources.select("source", "enabled", "shape")
    records = effective_records(effective_pages(landed)).groupBy("source").agg(F.count(F.lit(1)).alias("_n"))
    out = seen.join(dim, "source", "left").join(records, "source", "left")
    known = F.col("shape").isNotNull()
    accepted = known & F.coalesce("enabled", F.lit(False))
    return out.select(
        "source",
        known.alias("known"),
        "enabled",
        "shape",
        accepted.alias("accepted"),
        F.when(accepted, F.coalesce("_n", F.lit(0))).cast("bigint").alias("records"),
    )


# --- provider field types -------------------------------------------------------------


def _record_frame(records: DataFrame) -> DataFrame:
    return records.select("source", "pipeline_run_id", "record")


def stabilize_types(spark: SparkSession, base: str) -> DataFrame:
    """One inferred Spark type per provider field and run; conflicts and unknowns become text or string."""
    records = effective_records(effective_pages(_landed(spark, base)))
    return schema.stabilize_types(_record_frame(records))


def schema_drift_report(spark: SparkSession, base: str) -> DataFrame:
    """Per source and provider field: every type it took across runs, with the first and last run of each."""
    h = _history(_landed(spark, base))
    types = schema.stabilize_types(_record_frame(h.records))
    return schema.schema_drift_report(types, h.facts.select("source", "pipeline_run_id", "first_fetched_at"))


def widen_records(spark: SparkSession, base: str) -> DataFrame:
    """Lineage plus one typed column per provider field of every source's effective runs.

    ``_record`` has each record in full, for keys that differ from another column only in letter case.
    """
    records = parse.lineage(_history(_landed(spark, base)).records)
    types = schema.source_field_types(records.select(F.lit("all").alias("source"), "record"))
    struct = schema.source_schemas(spark, types, (bronze.RECORD_TEXT,)).get("all", T.StructType())
    return schema.widen(records.withColumn(bronze.RECORD_TEXT, F.col("record")), struct, [*LINEAGE_COLUMNS, bronze.RECORD_TEXT])


def schema_drift_union(spark: SparkSession, base: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """All committed runs of one source as one table, drifting fields cast to a common type."""
    committed = _committed(_landed(spark, base), source)
    types = schema.source_field_types(committed.select(F.col("_source").alias("source"), "record"))
    struct = schema.source_schemas(spark, types).get(source)
    return schema.widen(committed, struct) if struct is not None else committed.select(*LINEAGE_COLUMNS)


class EmptyCommits(Landed):
    """The landed tables with no commit markers, for rebuilding a lake from scratch."""

    def __init__(self, landed: Landed):
        super().__init__(landed.spark, landed.base)

    @property
    def run_manifests(self) -> DataFrame:
        return self.spark.createDataFrame([], super().run_manifests.schema)


# --- streaming and SQL ------------------------------------------------------------------


def rate_limit_windows(spark: SparkSession, base: str) -> DataFrame:
    """Attempts per source and hour by outcome, read as a stream with a checkpoint."""
    folder = _lake(spark, "rate-limits")
    return jobs.rate_limit_windows(spark, _landed(spark, base), f"{folder}/windows", f"{folder}/checkpoint")


def streaming_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per-run metrics maintained over the stage event log read as a stream."""
    folder = _lake(spark, "stream-metrics")
    m = jobs.stream_metrics(spark, _landed(spark, base), folder, f"{folder}/checkpoint")
    return m.select(
        "source", "pipeline_run_id", "status", "stage", "try_number", "updated_at", "records_written",
        "error_type", "events",
    )


def streaming_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Incremental ingest driven by responses read as a stream, with a checkpoint."""
    folder = _lake(spark, "stream-lake")
    return jobs.stream_ingest(spark, _landed(spark, base), folder, f"{folder}/checkpoint")


def lake_sql(spark: SparkSession, base: str, query: str = sql.DEFAULT_SQL) -> DataFrame:
    """Register the lake's views and run SQL over them (default: records per source)."""
    return sql.lake_sql(spark, _landed(spark, base), _lake(spark, "sql"), query)


def ops_views(spark: SparkSession, base: str) -> DataFrame:
    """Register manifests, metrics, run summaries and state as views; list them."""
    return sql.ops_views(spark, _landed(spark, base))

