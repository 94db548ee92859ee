"""Request audit, attempt outcomes and per-run metrics from the stage event log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.columns import kept_headers, run_slug, sha256_hex
from feedlake.operators.parse import conditional_request, page_record_count
from feedlake.operators.runs import RESPONSE_KEY, RUN, TRY
from feedlake.session import materialize

# Retry-After values above this many seconds defer the request instead of waiting.
MAX_RETRY_AFTER_SECONDS = 120
# A stage event's error message is kept up to this many characters.
MESSAGE_CHARS = 2000
# Counters and labels read from the ``fields`` object of stage events.
METRIC_COUNTERS = (
    "requests_made",
    "pages_fetched",
    "records_received",
    "records_written",
    "bytes_written",
    "new_records",
    "previously_seen_records",
)
METRIC_LABELS = ("extraction_status", "not_modified_reason", "state_commit")


# --- HTTP requests --------------------------------------------------------------------


def retry_after_seconds(value: Column, requested_at: Column) -> Column:
    """``Retry-After`` as seconds: delta-seconds, or an HTTP date measured from the request."""
    trimmed = F.trim(value)
    no_weekday = F.regexp_replace(F.regexp_replace(trimmed, r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun)[a-z]*,?\s+", ""), r"\s+", " ")
    # A two-digit year lies at most 50 years ahead.
    short_year = F.try_to_timestamp(no_weekday, F.lit("d-MMM-yy HH:mm:ss 'GMT'"))
    half_century = F.make_interval(F.lit(50))
    when = F.coalesce(
        F.try_to_timestamp(no_weekday, F.lit("d MMM yyyy HH:mm:ss 'GMT'")),
        F.try_to_timestamp(no_weekday, F.lit("d MMM yyyy HH:mm:ss Z")),
        F.when(short_year > requested_at + half_century, short_year - half_century - half_century).otherwise(short_year),
        F.try_to_timestamp(no_weekday, F.lit("MMM d HH:mm:ss yyyy")),
    )
    delta = (F.unix_micros(when) - F.unix_micros(requested_at)) / F.lit(1_000_000.0)
    return (
        F.when(trimmed.rlike(r"^[0-9]+$"), trimmed.cast("double"))
        .when(when.isNotNull(), F.greatest(F.lit(0.0), delta))
    )


def request_outcomes(attempts: DataFrame, responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    # Found among the responses alone, so that the attempts may be a stream.
    conditional = responses.where(conditional_request()).select(*RESPONSE_KEY, F.lit(True).alias("conditional")).distinct()
    a = attempts.join(conditional, RESPONSE_KEY, "left")
    status = F.col("status")
    seconds = F.when(status == 429, retry_after_seconds(F.col("retry_after"), F.col("requested_at")))
    outcome = (
        F.when((status == 200) | ((status == 304) & F.coalesce("conditional", F.lit(False))), "accepted")
        .when((status == 429) & (seconds > MAX_RETRY_AFTER_SECONDS), "deferred")
        .when(status == 429, "rate_limited")
        .when(status.isin(408, 425) | status.between(500, 599), "transient")
        .when(status.isNull() & F.col("error_type").isNotNull(), "transient")
        .otherwise("permanent")
    )
    return a.select(
        "attempt_id", *TRY, "seq", "attempt",
        outcome.alias("outcome"),
        seconds.cast("double").alias("retry_after_seconds"),
        outcome.isin("transient", "rate_limited", "deferred").alias("retryable"),
        *keep,
    )


def request_stats(attempts: DataFrame) -> DataFrame:
    """Per try: attempts, retries, bytes and a histogram by status or exception name."""
    key = F.coalesce(F.col("status").cast("string"), F.col("error_type"), F.lit("unknown"))
    histogram = (
        attempts.groupBy(*TRY, key.alias("k"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*TRY)
        .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("k", "n")))).alias("status_counts"))
    )
    totals = attempts.groupBy(*TRY).agg(
        F.count(F.lit(1)).alias("requests_made"),
        F.count_if(F.col("attempt") > 1).alias("retries"),
        F.sum(F.coalesce(F.col("body_bytes"), F.lit(0))).cast("bigint").alias("bytes_received"),
    )
    return totals.join(histogram, TRY, "inner").select(
        *TRY, "requests_made", "retries", "bytes_received", "status_counts"
    )


def request_log(pages: DataFrame) -> DataFrame:
    return pages.select(
        *RESPONSE_KEY,
        "url",
        "status",
        "fetched_at",
        "elapsed_ms",
        "attempts",
        F.octet_length("body").cast("bigint").alias("body_bytes"),
        sha256_hex("body").alias("body_sha256"),
        page_record_count().alias("record_count"),
        kept_headers("response_headers").alias("headers"),
    )


def retry_chains(outcomes: DataFrame) -> DataFrame:
    """Per request: its attempts in order, the waits between them and how it ended.

    ``outcomes`` comes from ``request_outcomes`` with ``requested_at`` kept. Waits are summed in whole microseconds.
    """
    attempt = F.struct("attempt", "attempt_id", F.unix_micros("requested_at").alias("at"), "outcome")
    chains = outcomes.groupBy(*RESPONSE_KEY).agg(F.array_sort(F.collect_list(attempt)).alias("chain"))
    last = F.size("chain") - 1
    waits = F.zip_with(
        F.slice("chain", 1, last), F.slice("chain", 2, last), lambda one, following: F.struct(one["outcome"].alias("after"), (following["at"] - one["at"]).alias("wait"))
    )
    chains = chains.withColumn("waits", waits)

    def seconds(*after: str) -> Column:
        counted = F.filter("waits", lambda wait: wait["after"].isin(*after)) if after else F.col("waits")
        return F.aggregate(counted, F.lit(0).cast("long"), lambda total, wait: total + wait["wait"]) / F.lit(1_000_000.0)

    return chains.select(
        *RESPONSE_KEY,
        F.size("chain").cast("bigint").alias("attempts"),
        F.col("chain.attempt_id").alias("attempt_ids"),
        F.col("chain.outcome").alias("outcomes"),
        F.transform("waits", lambda wait: wait["wait"] / F.lit(1_000_000.0)).alias("waits_seconds"),
        F.element_at("chain", -1)["outcome"].alias("final_outcome"),
        seconds().alias("delay_seconds"),
        seconds("rate_limited", "deferred").alias("rate_limit_seconds"),
        seconds("transient").alias("transient_seconds"),
    )


def latency_quantiles(attempts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 of elapsed_ms per source (rank error 1/accuracy)."""
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        attempts.where(F.col("elapsed_ms").isNotNull())
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("attempts"), q.alias("q"))
        .select(
            "source",
            "attempts",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p95"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def slug_collisions(run_requests: DataFrame, responses: DataFrame) -> DataFrame:
    keys = ["source", "ingestion_date", "pipeline_run_id"]
    runs_ = run_requests.select(*keys).unionByName(responses.select(*keys)).distinct()
    return (
        runs_.withColumn("slug", run_slug("pipeline_run_id"))
        .groupBy("source", "ingestion_date", "slug")
        .agg(F.array_sort(F.collect_list("pipeline_run_id")).alias("run_ids"))
        .where(F.size("run_ids") >= 2)
        .select("source", "ingestion_date", "slug", F.size("run_ids").cast("bigint").alias("runs"), "run_ids")
    )


def late_arrivals(distinct: DataFrame, manifests: DataFrame) -> DataFrame:
    m = manifests.select(*TRY, "committed_at")
    late = distinct.select(*RESPONSE_KEY, "landed_at").join(m, TRY, "inner").where(
        F.col("landed_at") > F.col("committed_at")
    )
    delay = F.floor((F.unix_micros("landed_at") - F.unix_micros("committed_at")) / F.lit(1_000_000))
    return late.select(*RESPONSE_KEY, "landed_at", "committed_at", delay.cast("bigint").alias("delay_seconds"))


# --- stage events ------------------------------------------------------------------------


def distinct_events(events: DataFrame) -> DataFrame:
    """Stage events with repeated deliveries removed (copies share their event_id)."""
    return events.dropDuplicates(["event_id"])


def _last_set(value: Column, key: str) -> Column:
    """Value of ``key`` in the last event that holds it (JSON null sets null)."""
    order = F.when(F.map_contains_key("_map", key), F.col("event_id"))
    return F.max_by(F.struct(value.alias("v")), order)["v"]


def source_run_metrics(events: DataFrame) -> DataFrame:
    """Fold stage events (in event_id order) into one metrics row per source and run."""
    # Exploding a single parsed map makes every aggregate below share one parse per event.
    ev = distinct_events(events).select("*", F.explode(F.array(F.from_json("fields", "map<string,string>"))).alias("_map"))
    nonrunning = F.when(F.col("status") != "running", F.col("event_id"))
    aggs = [
        F.min("ingestion_date").alias("ingestion_date"),
        F.max_by("stage", "event_id").alias("stage"),
        F.max_by("try_number", "event_id").alias("try_number"),
        F.max_by("status", "event_id").alias("_last_status"),
        F.max_by("status", nonrunning).alias("_last_final"),
        F.min_by("at", "event_id").alias("started_at"),
        F.max_by("at", "event_id").alias("updated_at"),
        F.count(F.lit(1)).alias("events"),
    ]
    for key in METRIC_COUNTERS:
        aggs.append(_last_set(F.col("_map")[key].cast("bigint"), key).alias(key))
    for key in METRIC_LABELS:
        aggs.append(_last_set(F.col("_map")[key], key).alias(key))
    aggs.append(_last_set(F.get_json_object(F.col("_map")["error"], "$.type"), "error").alias("error_type"))
    m = ev.groupBy(*RUN).agg(*aggs)
    status = (
        F.when(F.col("_last_status") != "running", F.col("_last_status"))
        .when(F.col("_last_final") == "succeeded", "succeeded")
        .otherwise("running")
    )
    m = m.withColumn("status", status)
    duration = F.when(
        F.col("status").isin("succeeded", "failed"),
        (F.unix_micros("updated_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0),
    )
    return m.select(
        *RUN, "ingestion_date", "stage", "try_number", "status", "started_at", "updated_at",
        duration.cast("double").alias("duration_seconds"),
        *METRIC_COUNTERS, *METRIC_LABELS, "error_type",
        F.col("events").cast("bigint"),
    )


def stage_attempts(events: DataFrame) -> DataFrame:
    """Every attempt of every stage of a run, paired from its start and end events, with duration, outcome and error."""
    running = F.col("status") == "running"
    found = distinct_events(events).groupBy(*RUN, "stage", "try_number").agg(
        F.min("event_id").alias("_first"),
        F.min_by("at", F.when(running, F.col("event_id"))).alias("started_at"),
        F.max_by("at", F.when(~running, F.col("event_id"))).alias("ended_at"),
        F.max_by(F.struct("status", "error"), "event_id").alias("_last"),
    )
    retries = Window.partitionBy(*RUN, "stage").orderBy("try_number")

    def seconds_after(earlier: Column) -> Column:
        return (F.unix_micros("started_at") - F.unix_micros(earlier)) / F.lit(1_000_000.0)

    return found.select(
        *RUN, "stage", "try_number",
        F.row_number().over(Window.partitionBy(*RUN).orderBy("_first")).cast("bigint").alias("position"),
        "started_at", "ended_at", F.col("_last.status").alias("status"),
        (-seconds_after(F.col("ended_at"))).alias("duration_seconds"),
        seconds_after(F.lag("ended_at").over(retries)).alias("retry_wait_seconds"),
        F.col("_last.error.type").alias("error_type"),
        F.substring(F.col("_last.error.message"), 1, MESSAGE_CHARS).alias("error_message"),
        F.col("_last.error.retryable").alias("retryable"),
    )


def with_stage_attempts(run_metrics: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per-run metrics with ``attempts``, the stage attempts of the run in order."""
    names = [name for name in attempts.columns if name not in RUN and name != "position"]
    per_run = attempts.groupBy(*RUN).agg(F.array_sort(F.collect_list(F.struct("position", *names))).alias("attempts"))
    return run_metrics.join(per_run, RUN, "left")


def failure_ledger(events: DataFrame) -> DataFrame:
    ev = distinct_events(events).where(F.col("status").isin("failed", "up_for_retry"))
    latest = (
        ev.where(F.col("status") == "failed")
        .groupBy("source")
        .agg(F.max("event_id").alias("_latest_failure"))
    )
    return ev.join(latest, "source", "left").select(
        "event_id", "source", "pipeline_run_id", "stage", "try_number", "at",
        F.col("status").alias("outcome"),
        F.col("error.type").alias("error_type"),
        F.substring(F.col("error.message"), 1, MESSAGE_CHARS).alias("message"),
        F.col("error.retryable").alias("retryable"),
        (F.col("status") == "failed").alias("is_terminal"),
        F.coalesce(F.col("event_id") == F.col("_latest_failure"), F.lit(False)).alias("latest_for_source"),
    )


def run_summary(run_requests: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per run ID across its sources: overall status, failed sources and totals."""
    members = run_requests.groupBy("pipeline_run_id", "source").agg(F.min("ingestion_date").alias("ingestion_date"))
    m = metrics.select(*RUN, "status", "requests_made", "records_received", "records_written", "bytes_written")
    joined = members.join(m, RUN, "left").withColumn("status", F.coalesce("status", F.lit("not_started")))
    ok = F.col("status") == "succeeded"
    out = joined.groupBy("pipeline_run_id").agg(
        F.min("ingestion_date").alias("ingestion_date"),
        F.count(F.lit(1)).alias("sources"),
        F.count_if(ok).alias("_ok"),
        F.array_sort(F.collect_list(F.when(~ok, F.col("source")))).alias("failed_sources"),
        F.map_from_entries(F.collect_list(F.struct("source", "status"))).alias("source_statuses"),
        *[F.sum(F.coalesce(c, F.lit(0))).cast("bigint").alias(c) for c in
          ("requests_made", "records_received", "records_written", "bytes_written")],
    )
    status = (
        F.when(F.col("_ok") == F.col("sources"), "succeeded").when(F.col("_ok") == 0, "failed").otherwise("partially_failed")
    )
    return out.select(
        "pipeline_run_id", "ingestion_date", status.alias("status"), F.col("sources").cast("bigint"),
        "failed_sources", "source_statuses", "requests_made", "records_received", "records_written", "bytes_written",
    )


def stuck_runs(distinct: DataFrame, manifests: DataFrame, events: DataFrame) -> DataFrame:
    ev = distinct_events(events)
    later = ev.where(F.col("stage").isin("validate", "load_bronze", "commit_state")).select(*RUN).distinct()
    last = ev.groupBy(*RUN).agg(
        F.max_by(F.struct("stage", "status", F.col("error.type").alias("etype")), "event_id").alias("_last"),
        F.max("try_number").alias("tries"),
    )
    landed = distinct.groupBy(*RUN).agg(F.count(F.lit(1)).alias("landed_responses"))
    return (
        landed.join(manifests.select(*RUN), RUN, "left_anti")
        .join(later, RUN, "left_semi")
        .join(last, RUN, "inner")
        .select(
            *RUN,
            F.col("_last.stage").alias("last_stage"),
            F.col("_last.status").alias("last_status"),
            F.col("_last.etype").alias("last_error_type"),
            F.col("tries").cast("int"),
            F.col("landed_responses").cast("bigint"),
        )
    )


def global_row_number(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number rows 1..n in a total order without moving all rows into one task.

    Rows are range-partitioned on the order, numbered inside each partition,
    and shifted by the row counts of the partitions before them (one small
    count per partition reaches the driver).
    """
    spark = df.sparkSession
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Written once: partitioning again could draw other range bounds, which the counts would not fit.
    ranged = materialize(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()))
    counts = ranged.groupBy("_part").count().collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets.append((row["_part"], running))
        running += row["count"]
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset long")
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (
        ranged.join(F.broadcast(offset_df), "_part", "inner")
        .withColumn(name, (local + F.col("_offset")).cast("bigint"))
        .drop("_part", "_offset")
    )


def run_history(metrics: DataFrame) -> DataFrame:
    cols = [
        "source", "pipeline_run_id", "status", "requests_made", "records_received", "records_written",
        "new_records", "previously_seen_records", "duration_seconds", "not_modified_reason", "updated_at",
    ]
    m = metrics.select(*cols).cache()
    succeeded = m.where(F.col("status") == "succeeded").count()
    ranked = global_row_number(
        m, [F.col("updated_at").desc(), F.col("source").asc(), F.col("pipeline_run_id").asc()], "recency_rank"
    )
    return ranked.select(*cols, "recency_rank", F.lit(succeeded).cast("bigint").alias("succeeded_runs"))
