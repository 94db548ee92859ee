"""Data-quality checks per try and the validation report that gates loading.

Every check is an aggregate keyed by (source, pipeline_run_id, try_number).
Bad data becomes check rows, never exceptions, so one bad run cannot fail a
job that holds many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.columns import LINEAGE_COLUMNS, body_hash, sorted_codes
from feedlake.operators.parse import page_record_count, readable
from feedlake.operators.runs import RUN, TRY

# A missing-ID or missing-field share strictly above this is an error.
ERROR_RATIO = 0.05


def level(missing: Column, ratio: Column) -> Column:
    return F.when(ratio > ERROR_RATIO, "error").when(missing > 0, "warning").otherwise("none")


def accepted_requests(attempts: DataFrame) -> DataFrame:
    """Per try: requests whose final attempt was accepted (HTTP 200 or 304)."""
    final = attempts.groupBy(*TRY, "seq").agg(F.max_by("status", "attempt").alias("final_status"))
    return final.groupBy(*TRY).agg(F.count_if(F.col("final_status").isin(200, 304)).alias("expected"))


def archive_reconcile(pages: DataFrame, attempts: DataFrame) -> DataFrame:
    per_try = pages.groupBy(*TRY).agg(
        F.countDistinct("seq").alias("responses"),
        F.count_if(F.col("status") != 200).alias("_non_200"),
        F.count_if(body_hash(pages) != F.col("body_sha256")).alias("_mismatch"),
    )
    joined = per_try.join(accepted_requests(attempts), TRY, "left").withColumn(
        "expected", F.coalesce("expected", F.lit(0)).cast("bigint")
    )
    counts_differ = F.col("responses") != F.col("expected")
    non_200 = F.when(~counts_differ, F.col("_non_200"))
    mismatch = F.when(~counts_differ, F.col("_mismatch"))
    errors = sorted_codes(
        (counts_differ, "archive_count_mismatch"),
        (~counts_differ & (F.col("_non_200") > 0), "http_status"),
        (~counts_differ & (F.col("_mismatch") > 0), "checksum_mismatch"),
    )
    return joined.select(
        *TRY,
        "responses",
        "expected",
        non_200.cast("bigint").alias("non_200"),
        mismatch.cast("bigint").alias("checksum_mismatch"),
        errors.alias("errors"),
        (F.size(errors) == 0).alias("ok"),
    )


def page_facts(pages: DataFrame) -> DataFrame:
    """Per try: response, parse and record counts plus the page-level warning flags."""
    is_ok = F.col("gate") == "ok"
    n = page_record_count()
    resumed = F.coalesce(F.get_json_object("context", "$.resumed_sweep") == "true", F.lit(False))
    feed = F.get_json_object("context", "$.feed")
    return pages.groupBy(*TRY).agg(
        F.first("shape").alias("shape"),
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("status") == 304).alias("not_modified_responses"),
        F.count_if(F.col("gate").isin("format_error", "schema_error")).alias("unparsed"),
        F.count_if(is_ok).alias("ok_responses"),
        F.sum(n).alias("records"),
        F.count_if(is_ok & (F.col("seq") == 1) & (n == 0) & ~resumed).alias("_empty_first"),
        F.count_if(is_ok & (n == 0)).alias("_empty_ok"),
        F.array_sort(F.collect_list(F.when(is_ok & (n == 0), feed))).alias("_empty_feeds"),
        F.max(is_ok & F.col("job_count").isNotNull() & (F.col("job_count") != F.size("records"))).alias(
            "job_count_mismatch"
        ),
        F.max(is_ok & F.coalesce(F.col("notice_missing"), F.lit(False))).alias("notice_missing"),
    )


def record_count_check(facts: DataFrame) -> DataFrame:
    kept = facts.where(F.col("not_modified_responses") < F.col("responses"))
    errors = sorted_codes((F.col("unparsed") > 0, "reparse_failed"), (F.col("records") == 0, "no_records"))
    return kept.select(
        *TRY,
        F.col("responses").cast("bigint"),
        F.col("unparsed").cast("bigint"),
        F.col("records").cast("bigint"),
        errors.alias("errors"),
        (F.size(errors) == 0).alias("ok"),
    )


def _empty_feed_columns() -> tuple[Column, Column, Column]:
    shape = F.col("shape")
    rss = shape == "rss"
    all_empty = rss & (F.col("_empty_ok") == F.col("ok_responses"))
    some_empty = rss & (F.col("_empty_ok") > 0)
    lvl = (
        F.when((shape == "cursor_json") & (F.col("_empty_first") > 0), "error")
        .when(shape.isin("notice_array", "counted_envelope") & (F.col("records") == 0), "error")
        .when(all_empty, "error")
        .when(some_empty, "warning")
        .otherwise("none")
    )
    code = (
        F.when((shape == "cursor_json") & (F.col("_empty_first") > 0), "empty_first_page")
        .when(shape.isin("notice_array", "counted_envelope") & (F.col("records") == 0), "empty_response")
        .when(all_empty, "all_feeds_empty")
        .when(some_empty, "empty_feed")
    )
    feeds = F.when(rss, F.col("_empty_feeds")).otherwise(F.array().cast("array<string>"))
    return lvl, code, feeds


def empty_feed_check(facts: DataFrame) -> DataFrame:
    lvl, code, feeds = _empty_feed_columns()
    return facts.where(F.col("ok_responses") > 0).select(
        *TRY, lvl.alias("level"), code.alias("code"), feeds.alias("empty_feeds")
    )


def record_id_facts(records: DataFrame) -> DataFrame:
    """Per try: record count, missing IDs and distinct IDs."""
    return records.groupBy(*TRY).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("source_job_id").isNull()).alias("missing"),
        F.count("source_job_id").alias("ids"),
        F.countDistinct("source_job_id").alias("distinct_ids"),
    )


def missing_identity_check(id_facts: DataFrame) -> DataFrame:
    ratio = F.col("missing") / F.col("records")
    return id_facts.select(
        *TRY,
        F.col("records").cast("bigint"),
        F.col("missing").cast("bigint"),
        ratio.cast("double").alias("ratio"),
        level(F.col("missing"), ratio).alias("level"),
    )


def duplicate_id_check(id_facts: DataFrame) -> DataFrame:
    dup = F.col("ids") - F.col("distinct_ids")
    return id_facts.select(
        *TRY,
        F.col("ids").cast("bigint"),
        F.col("distinct_ids").cast("bigint"),
        dup.cast("bigint").alias("duplicate_ids"),
        F.when(dup > 0, "warning").otherwise("none").alias("level"),
    )


def required_fields_check(records: DataFrame) -> DataFrame:
    """Per try and required field: records where the key is absent, JSON null or ``""``.

    Every record yields one row per required field, so one aggregation gives
    both the record count and the missing count.
    """
    # Exploding a single parsed map keeps the parse out of the loop over fields.
    parsed = readable(records).select(*TRY, "required_fields", F.explode(F.array(F.from_json("record", "map<string,string>"))).alias("_map"))
    fields = F.col("_map")
    flags = F.transform(
        F.array_distinct("required_fields"),
        lambda f: F.struct(f.alias("field"), (fields[f].isNull() | (fields[f] == "")).alias("missing")),
    )
    per_record = parsed.select(*TRY, F.explode(flags).alias("_f")).select(*TRY, "_f.field", "_f.missing")
    out = per_record.groupBy(*TRY, "field").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("missing").alias("missing")
    )
    ratio = F.col("missing") / F.col("records")
    return out.select(
        *TRY,
        "field",
        F.col("records").cast("bigint"),
        F.col("missing").cast("bigint"),
        ratio.cast("double").alias("ratio"),
        level(F.col("missing"), ratio).alias("level"),
    )


def reserved_field_check(records: DataFrame) -> DataFrame:
    """Runs whose records have a top-level provider field named exactly like a lineage column."""
    # Texts without such a name anywhere are told apart before any is parsed.
    suspects = readable(records.where(F.col("record").rlike("|".join(f'"{name}"' for name in LINEAGE_COLUMNS))))
    taken = F.array_intersect(F.json_object_keys("record"), F.array(*[F.lit(name) for name in LINEAGE_COLUMNS]))
    found = suspects.select(*RUN, taken.alias("taken")).where(F.size("taken") > 0)
    return found.groupBy(*RUN).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("taken")))).alias("fields"), F.count(F.lit(1)).alias("records")
    )


def validation_report(pages: DataFrame, records: DataFrame, attempts: DataFrame) -> DataFrame:
    """One report per effective try; checks run in stages and stop at the first that errs."""
    archive = archive_reconcile(pages, attempts).select(
        *TRY, "responses", F.col("errors").alias("_e1")
    )
    facts = page_facts(pages)
    lvl, code, _ = _empty_feed_columns()
    lvl = F.when(F.col("ok_responses") > 0, lvl)
    stage2 = facts.select(
        *TRY,
        F.col("records").cast("bigint").alias("_records"),
        F.concat(
            sorted_codes((F.col("unparsed") > 0, "reparse_failed"), (F.col("records") == 0, "no_records")),
            F.when(lvl == "error", F.array(code)).otherwise(F.array().cast("array<string>")),
        ).alias("_e2"),
        sorted_codes(
            (lvl == "warning", "empty_feed"),
            (F.col("job_count_mismatch"), "job_count_mismatch"),
            (F.col("notice_missing"), "notice_missing"),
        ).alias("_w2"),
    )
    ids = record_id_facts(records)
    ratio = F.col("missing") / F.col("records")
    id_level = level(F.col("missing"), ratio)
    stage3_ids = ids.select(
        *TRY,
        F.col("missing").cast("bigint").alias("_missing"),
        (F.col("ids") - F.col("distinct_ids")).cast("bigint").alias("_dups"),
        id_level.alias("_id_level"),
    )
    req = required_fields_check(records)
    stage3_req = req.groupBy(*TRY).agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col("missing") > 0, F.struct("field", "missing")))
        ).alias("_missing_required"),
        F.collect_list(F.when(F.col("level") == "error", F.concat(F.lit("missing_required:"), "field"))).alias("_req_e"),
        F.collect_list(F.when(F.col("level") == "warning", F.concat(F.lit("missing_required:"), "field"))).alias("_req_w"),
    )
    r = archive.join(stage2, TRY, "left").join(stage3_ids, TRY, "left").join(stage3_req, TRY, "left")

    stage1_ok = F.size("_e1") == 0
    ran2 = stage1_ok & F.col("_records").isNotNull()
    stage2_ok = ran2 & (F.size(F.coalesce("_e2", F.array().cast("array<string>"))) == 0)
    ran3 = stage2_ok & (F.col("_records") > 0)
    empty = F.array().cast("array<string>")
    e3 = F.concat(
        F.when(F.col("_id_level") == "error", F.array(F.lit("missing_source_job_id"))).otherwise(empty),
        F.coalesce("_req_e", empty),
    )
    w3 = F.concat(
        F.when(F.col("_id_level") == "warning", F.array(F.lit("missing_source_job_id"))).otherwise(empty),
        F.coalesce("_req_w", empty),
        F.when(F.col("_dups") > 0, F.array(F.lit("duplicate_source_job_ids"))).otherwise(empty),
    )
    errors = F.array_sort(
        F.concat(
            F.col("_e1"),
            F.when(ran2, F.coalesce("_e2", empty)).otherwise(empty),
            F.when(ran3, e3).otherwise(empty),
        )
    )
    warnings = F.array_sort(
        F.concat(
            F.when(ran2, F.coalesce("_w2", empty)).otherwise(empty),
            F.when(ran3, w3).otherwise(empty),
        )
    )
    return r.select(
        *TRY,
        F.col("responses").cast("bigint"),
        F.when(ran2, F.col("_records")).cast("bigint").alias("records"),
        F.when(ran3, F.coalesce("_missing", F.lit(0))).cast("bigint").alias("missing_source_job_id"),
        F.when(ran3, F.coalesce("_dups", F.lit(0))).cast("bigint").alias("duplicate_source_job_ids"),
        F.when(ran3, F.coalesce("_missing_required", F.create_map().cast("map<string,bigint>"))).alias(
            "missing_required"
        ),
        errors.alias("errors"),
        warnings.alias("warnings"),
        (F.size(errors) == 0).alias("ok"),
    )
