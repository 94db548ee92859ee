"""Gate, parse and explode landed responses into provider records.

Every response goes through one Arrow-batched parse per body. The parse
returns the gate reason, the canonical JSON text of each record, its job ID
and the envelope facts of the page; Spark then explodes, hashes and joins.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from feedlake.functions.columns import LINEAGE_COLUMNS, has_header, header, sha256_hex
from feedlake.functions.payload import READABLE_NUMBER, parse_page, with_readable_numbers
from feedlake.operators.runs import RESPONSE_KEY

FORMAT_REASONS = ("html_content_type", "invalid_utf8", "invalid_json", "invalid_xml", "xml_entities")
SCHEMA_REASONS = ("wrong_envelope", "non_object_entry")

PAGE_FIELDS = [
    T.StructField("reason", T.StringType()),
    T.StructField("records", T.ArrayType(T.StringType())),
    T.StructField("ids", T.ArrayType(T.StringType())),
    T.StructField("next_cursor", T.StringType()),
    T.StructField("total_count", T.LongType()),
    T.StructField("updated_at", T.LongType()),
    T.StructField("job_count", T.LongType()),
    T.StructField("total_job_count", T.LongType()),
    T.StructField("notice_last_updated", T.LongType()),
    T.StructField("notice_missing", T.BooleanType()),
    T.StructField("min_pub_date", T.LongType()),
    T.StructField("max_pub_date", T.LongType()),
    T.StructField("channel_title", T.StringType()),
    T.StructField("channel_ttl", T.StringType()),
]
PAGE_SCHEMA = T.StructType(PAGE_FIELDS)
PAGE_COLUMNS = [f.name for f in PAGE_FIELDS]


def _parse_batch(shape: pd.Series, body: pd.Series, id_fields: pd.Series) -> pd.DataFrame:
    rows = []
    for s, b, f in zip(shape, body, id_fields):
        fields = [] if f is None else [x for x in f]
        rows.append(parse_page(s, b, fields))
    return pd.DataFrame(rows, columns=PAGE_COLUMNS)


# Marked non-deterministic only so the optimizer never copies the call into a
# pushed-down filter: each body is parsed exactly once per plan.
parse_pages = pandas_udf(_parse_batch, PAGE_SCHEMA).asNondeterministic()


@pandas_udf(T.StringType())
def _with_readable_numbers(record: pd.Series) -> pd.Series:
    return record.map(with_readable_numbers, na_action="ignore")


def readable(records: DataFrame, into: str = "record") -> DataFrame:
    """Records that Spark's JSON functions can read, put into column ``into``.

    They give up a whole record for one number of 1,000 characters; such numbers become strings. Only these records' texts go through Python.
    """
    long_number = F.when(F.col("record").rlike(f"[-+.eE0-9]{{{READABLE_NUMBER}}}"), F.col("record"))
    return records.withColumn(into, F.coalesce(_with_readable_numbers(long_number), F.col("record")))


def source_dimension(sources: DataFrame) -> DataFrame:
    """The configured feeds with the settings that parsing and sweeping need."""
    return sources.select(
        "source", "shape", "mode", "id_fields", "required_fields", "feeds", "enabled",
        "page_limit", "max_pages", "initial_lookback_hours", "overlap_seconds",
    )


def with_shape(responses: DataFrame, sources: DataFrame) -> DataFrame:
    dim = source_dimension(sources).select("source", "shape", "id_fields", "required_fields", "mode")
    return responses.join(dim, "source", "inner")


def html_content_type() -> Column:
    return F.coalesce(F.lower(header("response_headers", "content-type")).contains("text/html"), F.lit(False))


def gate_pages(shaped: DataFrame) -> DataFrame:
    """Parse each response once and label it ok, not_modified, format_error or schema_error.

    304 responses and HTML error pages are labelled without parsing.
    """
    is_304 = F.col("status") == 304
    is_html = html_content_type()
    body_to_parse = F.when(~is_304 & ~is_html, F.col("body"))
    parsed = shaped.withColumn("_is_html", is_html).withColumn(
        "_page", parse_pages(F.col("shape"), body_to_parse, F.col("id_fields"))
    )
    reason = (
        F.when(is_304, F.lit(None))
        .when(F.col("_is_html"), F.lit("html_content_type"))
        .otherwise(F.col("_page.reason"))
    )
    gate = (
        F.when(is_304, F.lit("not_modified"))
        .when(reason.isin(*FORMAT_REASONS), F.lit("format_error"))
        .when(reason.isin(*SCHEMA_REASONS), F.lit("schema_error"))
        .otherwise(F.lit("ok"))
    )
    return parsed.select(
        "*", gate.alias("gate"), reason.alias("reason"),
        *[F.col(f"_page.{c}").alias(c) for c in PAGE_COLUMNS if c != "reason"],
    ).drop("_page", "_is_html")


def page_record_count() -> Column:
    """Records a page yields: its exploded rows when ok, else 0."""
    return F.when(F.col("gate") == "ok", F.size("records")).otherwise(F.lit(0)).cast("bigint")


def explode_records(pages: DataFrame, *keep: str) -> DataFrame:
    """One row per record of every ok page, with its position, text and job ID."""
    cols = list(RESPONSE_KEY) + [c for c in keep if c not in RESPONSE_KEY]
    return pages.where(F.col("gate") == "ok").select(
        *cols,
        F.posexplode(F.arrays_zip(F.col("records").alias("record"), F.col("ids").alias("source_job_id"))).alias(
            "record_index", "_r"
        ),
    ).select(
        *cols,
        F.col("record_index").cast("int").alias("record_index"),
        F.col("_r.record").alias("record"),
        F.col("_r.source_job_id").alias("source_job_id"),
    )


def lineage(records: DataFrame) -> DataFrame:
    """The ten lineage columns (plus the record text) of exploded records."""
    return records.select(
        F.col("source").alias("_source"),
        F.col("source_job_id").alias("_source_job_id"),
        F.col("pipeline_run_id").alias("_pipeline_run_id"),
        F.col("ingestion_date").alias("_ingestion_date"),
        F.col("fetched_at").alias("_extracted_at"),
        F.col("seq").cast("int").alias("_request_seq"),
        F.col("url").alias("_request_url"),
        F.col("context").alias("_request_context"),
        F.col("record_index").cast("int").alias("_record_index"),
        sha256_hex(F.col("record")).alias("_record_sha256"),
        F.col("record"),
    )


def lineage_only(df: DataFrame) -> DataFrame:
    return df.select(*LINEAGE_COLUMNS)


def conditional_request() -> Column:
    return has_header("request_headers", "if-none-match") | has_header("request_headers", "if-modified-since")
