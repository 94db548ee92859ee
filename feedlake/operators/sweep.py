"""Cursor sweeps: where each run's newest-first pages stop, and the watermark it leaves.

The page a sweep stops on depends on the watermark, and the watermark depends
on how earlier sweeps ended, so the rule is a true recurrence. It runs as an
``ordered_fold`` over one small summary row per landed page (page minimum and
maximum ``pubDate``, next cursor, record count), never over records.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.operators.changes import with_stored
from feedlake.operators.history import none_if_nan, ordered_fold
from feedlake.operators.parse import page_record_count, source_dimension
from feedlake.operators.runs import TRY

SWEEP_SCHEMA = (
    "source string, pipeline_run_id string, try_number int, watermark_used long, stop_below long, "
    "pages_landed long, pages_kept long, records_kept long, stop_reason string, last_kept_seq int, "
    "applied boolean, sweep_complete boolean, watermark_after long, cursor_after string, high_mark_after long, "
    "watermark_before long, cursor_before string, high_mark_before long"
)
COMPLETE = ("watermark_reached", "end_of_feed")
# Sweep settings used when a cursor feed leaves them unset: look back 48 hours
# on a first sweep and re-read one hour of overlap. A feed without max_pages has no page cap.
DEFAULT_LOOKBACK_HOURS = 48
DEFAULT_OVERLAP_SECONDS = 3600


def page_summaries(pages: DataFrame, facts: DataFrame, sources: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One row per landed page of each cursor run's effective try, with run and source settings."""
    settings = source_dimension(sources).select("source", "initial_lookback_hours", "overlap_seconds", "max_pages")
    run_cols = facts.select(
        *TRY,
        F.unix_seconds("first_fetched_at").alias("first_fetched_epoch"),
        F.unix_micros("first_fetched_at").alias("first_fetched_micros"),
        "ok",
        "full_refresh",
        (
            F.get_json_object("seq1_context", "$.cursor").isNotNull()
            | F.coalesce(F.get_json_object("seq1_context", "$.resumed_sweep") == "true", F.lit(False))
        ).alias("resumed"),
    )
    summaries = (
        pages.where(F.col("shape") == "cursor_json")
        .select(*TRY, "seq", "min_pub_date", "max_pub_date", "next_cursor", page_record_count().alias("records"))
        .join(run_cols, TRY, "inner")
        .join(settings, "source", "inner")
    )
    return with_stored(summaries, stored, "watermark", "cursor", "high_mark")


def _int(value):
    value = none_if_nan(value)
    return None if value is None else int(value)


def _sweep_fold(rows: Iterator[tuple]) -> Iterator[tuple]:
    states: dict[str, tuple] = {}
    run: list = []

    def finish(pages: list) -> tuple:
        head = pages[0]
        left = (_int(head.stored_watermark), none_if_nan(head.stored_cursor), _int(head.stored_high_mark))
        watermark, cursor, high_mark = states.get(head.source, left)
        full_refresh = bool(head.full_refresh)
        if watermark is None or full_refresh:
            lookback = _int(head.initial_lookback_hours)
            lookback = DEFAULT_LOOKBACK_HOURS if lookback is None else lookback
            used = _int(head.first_fetched_epoch) - lookback * 3600
        else:
            used = watermark
        overlap = _int(head.overlap_seconds)
        stop_below = used - (DEFAULT_OVERLAP_SECONDS if overlap is None else overlap)
        max_pages = _int(head.max_pages)
        kept, reason = 0, None
        for page in pages:
            kept += 1
            low = _int(page.min_pub_date)
            if low is not None and low < stop_below:
                reason = "watermark_reached"
            elif none_if_nan(page.next_cursor) is None:
                reason = "end_of_feed"
            elif max_pages is not None and kept >= max_pages:
                reason = "max_pages"
            if reason:
                break
        kept_pages = pages[:kept]
        records = sum(_int(p.records) or 0 for p in kept_pages)
        run_high = next((_int(p.max_pub_date) for p in kept_pages if _int(p.max_pub_date) is not None), None)
        if bool(head.resumed) and high_mark is not None:
            run_high = high_mark
        complete = reason in COMPLETE
        applied = bool(head.ok)
        before = (watermark, cursor, high_mark)
        if applied:
            if complete:
                new_wm = used if run_high is None else max(used, run_high)
                states[head.source] = (new_wm, None, None)
            else:
                states[head.source] = (watermark, none_if_nan(kept_pages[-1].next_cursor), run_high)
        after = states.get(head.source, left)
        return (
            head.source, head.pipeline_run_id, _int(head.try_number), used, stop_below,
            len(pages), kept, records, reason, _int(kept_pages[-1].seq),
            applied, complete, after[0], after[1], after[2], before[0], before[1], before[2],
        )

    for row in rows:
        if run and (row.source != run[0].source or row.pipeline_run_id != run[0].pipeline_run_id):
            yield finish(run)
            run = []
        run.append(row)
    if run:
        yield finish(run)


def sweeps(pages: DataFrame, facts: DataFrame, sources: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Cut and state transition of every cursor run, in run order per source, from the stored state on."""
    summaries = page_summaries(pages, facts, sources, stored)
    return ordered_fold(
        summaries, ["source"], ["first_fetched_micros", "pipeline_run_id", "seq"], _sweep_fold, SWEEP_SCHEMA
    )


def watermark_cut(sweep: DataFrame) -> DataFrame:
    return sweep.select(
        "source", "pipeline_run_id", "try_number", "watermark_used", "stop_below",
        "pages_landed", "pages_kept", "records_kept", "stop_reason",
    )


def sweep_advance(sweep: DataFrame) -> DataFrame:
    return sweep.select(
        "source", "pipeline_run_id", "applied", "sweep_complete", "watermark_after", "cursor_after", "high_mark_after"
    )


def final_sweep_state(sweep: DataFrame, facts: DataFrame) -> DataFrame:
    """Per cursor source: watermark, cursor and high mark after its last run."""
    order = facts.select(*TRY, "first_fetched_at")
    pos = F.struct("first_fetched_at", "pipeline_run_id")
    return (
        sweep.join(order, TRY, "inner")
        .groupBy("source")
        .agg(F.max_by(F.struct("watermark_after", "cursor_after", "high_mark_after"), pos).alias("s"))
        .select(
            "source",
            F.col("s.watermark_after").alias("watermark"),
            F.col("s.cursor_after").alias("cursor"),
            F.col("s.high_mark_after").alias("high_mark"),
        )
    )


def fetch_plan(sources: DataFrame, state: DataFrame, now: Column) -> DataFrame:
    """The requests that the next run of every enabled feed can send before any reply, from the stored state alone.

    RSS feeds get one request per feed name. Counted feeds send their stored validators, so that an unchanged
    listing costs one short answer. Cursor feeds start at the saved cursor, or at the newest job, and read back to ``stop_below``.
    """
    shape = F.col("shape")
    feeds = F.when(shape == "rss", F.coalesce("feeds", F.array().cast("array<string>"))).otherwise(F.array(F.lit(None).cast("string")))
    planned = sources.where("enabled").join(state.select("source", "watermark", "cursor", "etag", "last_modified"), "source", "left")
    planned = planned.select("*", F.posexplode(feeds).alias("_at", "_feed"))
    url = F.when(shape == "rss", F.concat(F.regexp_replace("endpoint", "/+$", ""), F.lit("/"), "_feed", F.lit(".rss"))).otherwise(F.col("endpoint"))
    validators = F.create_map(F.lit("If-Modified-Since"), F.col("last_modified"), F.lit("If-None-Match"), F.col("etag"))
    headers = F.map_filter(validators, lambda _, value: (shape == "counted_envelope") & value.isNotNull() & (value != ""))
    cursor_feed = shape == "cursor_json"
    lookback = F.coalesce("initial_lookback_hours", F.lit(DEFAULT_LOOKBACK_HOURS)) * 3600
    watermark = F.when(cursor_feed, F.coalesce("watermark", F.unix_seconds(now) - lookback)).cast("bigint")
    overlap = F.coalesce("overlap_seconds", F.lit(DEFAULT_OVERLAP_SECONDS))
    return planned.select(
        "source", (F.col("_at") + 1).alias("seq"), url.alias("url"), headers.alias("headers"),
        F.when(cursor_feed, F.col("cursor")).alias("cursor"), watermark.alias("watermark"), (watermark - overlap).cast("bigint").alias("stop_below"),
    )
