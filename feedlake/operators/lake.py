"""Committed records of the lake and the reports built on them.

A run is visible exactly when it has a manifest. Committed records are
rebuilt from the manifest's try of the landed responses, so responses of
uncommitted runs are dropped before any body is parsed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.columns import LINEAGE_COLUMNS
from feedlake.operators import parse, runs
from feedlake.operators.runs import TRY
from feedlake.session import materialize

RECORD_COLUMNS = list(LINEAGE_COLUMNS) + ["record"]


def committed_pages(
    responses: DataFrame,
    manifests: DataFrame,
    sources: DataFrame,
    source: str | None = None,
    day: dt.date | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Gated pages of every committed run, of the try that was committed.

    ``source``, ``day`` (ingestion date) and ``run_id`` narrow the runs; they
    are applied to both tables before anything else, so they reach the
    Parquet scans as pushed filters and other runs' bodies are never read.
    """
    committed = manifests
    for column, value in (("source", source), ("ingestion_date", day), ("pipeline_run_id", run_id)):
        if value is not None:
            committed = committed.where(F.col(column) == F.lit(value))
            responses = responses.where(F.col(column) == F.lit(value))
    committed = committed.select(*TRY).distinct()
    landed = responses.join(committed, TRY, "left_semi")
    return parse.gate_pages(parse.with_shape(runs.distinct_responses(landed), sources))


def page_records(pages: DataFrame) -> DataFrame:
    """Lineage rows and record text of gated pages."""
    return parse.lineage(parse.explode_records(pages, "ingestion_date", "fetched_at", "url", "context")).select(*RECORD_COLUMNS)


def committed_records(responses: DataFrame, manifests: DataFrame, sources: DataFrame, source: str | None = None, **narrow) -> DataFrame:
    """Lineage rows and record text of every committed run, narrowed like ``committed_pages``."""
    return page_records(committed_pages(responses, manifests, sources, source, **narrow))


def bronze_all(records: DataFrame) -> DataFrame:
    """Bag union of the lineage columns of every source's committed records."""
    return records.select(*LINEAGE_COLUMNS)


def records_per_source(bronze: DataFrame) -> DataFrame:
    return (
        bronze.groupBy("_source")
        .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("_source_job_id").alias("distinct_jobs"))
        .orderBy("_source")
    )


def approx_distinct_jobs(bronze: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct job IDs per source (standard error ``relative_error``)."""
    return (
        bronze.groupBy("_source")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.approx_count_distinct("_source_job_id", rsd=relative_error).alias("approx_distinct_jobs"),
        )
        .orderBy("_source")
    )


def records_per_day(bronze: DataFrame) -> DataFrame:
    return (
        bronze.groupBy("_source", "_ingestion_date")
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy(F.col("_ingestion_date").desc(), "_source")
    )


def day_counts(bronze: DataFrame, day: dt.date) -> DataFrame:
    """Committed records per source on one ingestion date."""
    return (
        bronze.where(F.col("_ingestion_date") == F.lit(day))
        .groupBy("_source")
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy("_source")
    )


def json_path(field: Column | str) -> Column:
    name = F.lit(field) if isinstance(field, str) else field
    return F.concat(F.lit("$['"), name, F.lit("']"))


def field_value(record: str, field: str, as_type: str) -> Column:
    """The field when its JSON type matches ``as_type`` (string or bigint), else null."""
    path = json_path(field)
    v = F.try_variant_get(F.parse_json(F.col(record)), path, "variant")
    kind = F.schema_of_variant(v)
    wanted = "STRING" if as_type == "string" else "BIGINT"
    return F.when(kind == wanted, F.try_variant_get(F.parse_json(F.col(record)), path, as_type))


def provider_preview(records: DataFrame, rows: int = 20) -> DataFrame:
    ordered = parse.readable(records.orderBy("_pipeline_run_id", "_request_seq", "_record_index").limit(rows))
    w = Window.orderBy("_pipeline_run_id", "_request_seq", "_record_index")
    return ordered.select(
        F.row_number().over(w).cast("int").alias("position"),
        "_pipeline_run_id",
        "_request_seq",
        "_record_index",
        field_value("record", "guid", "string").alias("guid"),
        field_value("record", "title", "string").alias("title"),
        field_value("record", "companyName", "string").alias("companyName"),
        F.timestamp_seconds(field_value("record", "pubDate", "bigint")).alias("published"),
    )


def top_by_field(records: DataFrame, field: str, k: int, id_field: str = "id") -> DataFrame:
    """Top ``k`` records by a provider string field, ascending by code point."""
    value = field_value("record", field, "string")
    id_text = F.get_json_object(F.col("record"), f"$['{id_field}']")
    top = (
        parse.readable(records).select(value.alias("value"), id_text.alias("id"), "_pipeline_run_id", "_request_seq", "_record_index")
        .orderBy(F.col("value").asc_nulls_last(), "_pipeline_run_id", "_request_seq", "_record_index")
        .limit(k)
    )
    w = Window.orderBy(F.col("value").asc_nulls_last(), "_pipeline_run_id", "_request_seq", "_record_index")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "value", "id", "_pipeline_run_id", "_request_seq", "_record_index"
    )


def ids_in_run(bronze: DataFrame, run_id: str) -> DataFrame:
    return (
        bronze.where(F.col("_pipeline_run_id") == run_id)
        .select("_source", "_source_job_id")
        .orderBy("_source", F.col("_source_job_id").asc_nulls_last())
    )


def json_type_name(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    return (
        F.when(kind == "STRING", "string")
        .when(kind == "BIGINT", "integer")
        .when(kind.startswith("DECIMAL") & kind.endswith(",0)"), "integer")
        .when(kind.startswith("DECIMAL") | (kind == "DOUBLE") | (kind == "FLOAT"), "number")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind == "VOID", "null")
        .otherwise(F.lower(kind))
    )


def run_profile(records: DataFrame, sources: DataFrame) -> DataFrame:
    """Records per committed run by ID presence and the JSON type of the ID field."""
    dim = parse.source_dimension(sources).select(F.col("source").alias("_source"), "id_fields")
    keyed = parse.readable(records).join(dim, "_source", "left").withColumn(
        "_id_field",
        F.element_at(F.filter("id_fields", lambda f: F.array_contains(F.json_object_keys("record"), f)), 1),
    )
    v = F.try_variant_get(F.parse_json(F.col("record")), json_path(F.col("_id_field")), "variant")
    kind = json_type_name(v)
    # A variant forgets that 1.0 was written with a fraction; the ID text keeps it.
    written_as_fraction = (kind == "integer") & ~F.coalesce("_source_job_id", F.lit("0")).rlike("^-?[0-9]+$")
    id_type = F.when(F.col("_id_field").isNull(), F.lit("absent")).when(written_as_fraction, "number").otherwise(kind)
    return (
        keyed.select(
            F.col("_source").alias("source"),
            F.col("_pipeline_run_id").alias("pipeline_run_id"),
            F.col("_source_job_id").isNotNull().alias("id_present"),
            id_type.alias("id_type"),
        )
        .groupBy("source", "pipeline_run_id", "id_present", "id_type")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def manifest_inventory(manifests: DataFrame, bronze: DataFrame) -> DataFrame:
    counts = bronze.groupBy(F.col("_source").alias("source"), F.col("_pipeline_run_id").alias("pipeline_run_id")).agg(
        F.count(F.lit(1)).alias("records_written")
    )
    inv = manifests.select("source", "ingestion_date", "pipeline_run_id", "try_number", "records_key").join(
        counts, ["source", "pipeline_run_id"], "left"
    )
    inv = inv.withColumn("records_written", F.coalesce("records_written", F.lit(0)).cast("bigint"))
    return inv.withColumn(
        "date_records", F.sum("records_written").over(Window.partitionBy("ingestion_date")).cast("bigint")
    ).select("source", "ingestion_date", "pipeline_run_id", "try_number", "records_key", "records_written", "date_records")


def commit_order(manifests: DataFrame) -> DataFrame:
    """Each committed run with its position key: committed_at, then run ID."""
    return manifests.select("source", "pipeline_run_id", "committed_at").dropDuplicates(["source", "pipeline_run_id"])


def run_ids(records: DataFrame) -> DataFrame:
    """Distinct non-null job IDs of each run."""
    return (
        records.where(F.col("_source_job_id").isNotNull())
        .select(
            F.col("_source").alias("source"),
            F.col("_pipeline_run_id").alias("pipeline_run_id"),
            F.col("_source_job_id").alias("source_job_id"),
        )
        .distinct()
    )


def novelty(ids: DataFrame, order: DataFrame, order_cols: list[str]) -> DataFrame:
    """Split each run's distinct IDs into new and previously seen.

    An ID is new in the first run (by ``order_cols``, then run ID) that holds
    it. Counting first occurrences per run needs two partial aggregations and
    no join of IDs back to runs, so a job ID repeated in many runs never
    concentrates in one task.
    """
    keyed = materialize(ids.join(order, ["source", "pipeline_run_id"], "inner"))
    pos = F.struct(*[F.col(c) for c in order_cols], F.col("pipeline_run_id"))
    first = keyed.groupBy("source", "source_job_id").agg(F.min_by("pipeline_run_id", pos).alias("pipeline_run_id"))
    new = first.groupBy("source", "pipeline_run_id").agg(F.count(F.lit(1)).alias("new_records"))
    distinct = keyed.groupBy("source", "pipeline_run_id").agg(F.count(F.lit(1)).alias("distinct_ids"))
    return (
        order.join(distinct, ["source", "pipeline_run_id"], "left")
        .join(new, ["source", "pipeline_run_id"], "left")
        .withColumn("distinct_ids", F.coalesce("distinct_ids", F.lit(0)).cast("bigint"))
        .withColumn("new_records", F.coalesce("new_records", F.lit(0)).cast("bigint"))
        .withColumn("previously_seen_records", (F.col("distinct_ids") - F.col("new_records")).cast("bigint"))
    )


def new_vs_seen(records: DataFrame, manifests: DataFrame) -> DataFrame:
    order = commit_order(manifests)
    return novelty(run_ids(records), order, ["committed_at"]).select(
        "source", "pipeline_run_id", "committed_at", "distinct_ids", "new_records", "previously_seen_records"
    )


def posting_lifetimes(records: DataFrame, manifests: DataFrame) -> DataFrame:
    order = commit_order(manifests)
    rec = (
        records.where(F.col("_source_job_id").isNotNull())
        .select(
            F.col("_source").alias("source"),
            F.col("_pipeline_run_id").alias("pipeline_run_id"),
            F.col("_source_job_id").alias("source_job_id"),
        )
        .join(order, ["source", "pipeline_run_id"], "inner")
    )
    pos = F.struct("committed_at", "pipeline_run_id")
    return rec.groupBy("source", "source_job_id").agg(
        F.min_by("pipeline_run_id", pos).alias("first_run_id"),
        F.min("committed_at").alias("first_committed_at"),
        F.max_by("pipeline_run_id", pos).alias("last_run_id"),
        F.max("committed_at").alias("last_committed_at"),
        F.countDistinct("pipeline_run_id").alias("runs"),
        F.count(F.lit(1)).alias("records"),
    )


def source_freshness(sources: DataFrame, manifests: DataFrame, responses: DataFrame) -> DataFrame:
    """Per configured feed: its last commit, and how stale it is against the newest landing.

    The clock instant is the latest ``landed_at`` in the responses table,
    so the answer depends on the data, not on the machine's clock.
    """
    landed = responses.groupBy("source", "pipeline_run_id").agg(F.max("landed_at").alias("_landed"))
    now = responses.agg(F.max("landed_at")).first()[0]
    committed = manifests.groupBy("source").agg(
        F.count(F.lit(1)).alias("committed_runs"),
        F.max_by("pipeline_run_id", F.struct("committed_at", "pipeline_run_id")).alias("last_committed_run_id"),
        F.max("committed_at").alias("last_committed_at"),
    )
    waiting = (
        landed.join(manifests.select("source", "pipeline_run_id"), ["source", "pipeline_run_id"], "left_anti")
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("uncommitted_runs"), F.max("_landed").alias("last_landed_at"))
    )
    out = (
        sources.select("source", "enabled")
        .join(committed, "source", "left")
        .join(waiting, "source", "left")
    )
    hours = (F.unix_micros(F.lit(now).cast("timestamp")) - F.unix_micros("last_committed_at")) / F.lit(3_600_000_000.0)
    return out.select(
        "source",
        "enabled",
        F.coalesce("committed_runs", F.lit(0)).cast("bigint").alias("committed_runs"),
        "last_committed_run_id",
        "last_committed_at",
        F.coalesce("uncommitted_runs", F.lit(0)).cast("bigint").alias("uncommitted_runs"),
        "last_landed_at",
        F.round(hours, 3).cast("double").alias("hours_since_commit"),
    )
