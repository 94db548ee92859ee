"""Change detection for snapshot feeds: unchanged bodies, HTTP validators, feed hashes.

A run is compared with the state its source last *applied*, not with the
previous run: a run that fails validation never becomes the comparison. Each
rule reduces to "the last value set by an earlier qualifying run", which
``carry_last`` computes as a parallel scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.columns import body_hash, header
from feedlake.operators.history import carry_last
from feedlake.operators.runs import TRY

ORDER = ["_order_at", "pipeline_run_id"]


STORED_STATE = {
    "watermark": "long", "cursor": "string", "high_mark": "long", "etag": "string", "last_modified": "string", "content_sha256": "string",
    "feed_sha256": "map<string,string>",
}


def with_stored(runs_: DataFrame, stored: DataFrame | None, *names: str) -> DataFrame:
    """Add ``stored_<name>``: what the source's stored state has, null without one."""
    if stored is None:
        return runs_.withColumns({f"stored_{name}": F.lit(None).cast(STORED_STATE[name]) for name in names})
    return runs_.join(stored.select("source", *[F.col(name).alias(f"stored_{name}") for name in names]), "source", "left")


def full_refresh_flags(run_requests: DataFrame) -> DataFrame:
    """Per try: whether a full refresh was asked (null reads as false)."""
    return run_requests.groupBy(*TRY).agg(
        F.max(F.coalesce(F.col("full_refresh"), F.lit(False))).alias("full_refresh")
    )


def run_facts(pages: DataFrame, validation: DataFrame, run_requests: DataFrame) -> DataFrame:
    """One row per effective try with the facts change detection needs."""
    seq1 = F.col("seq") == 1
    facts = pages.groupBy(*TRY).agg(
        F.first("shape").alias("shape"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.min(F.when(seq1, F.col("fetched_at"))).alias("seq1_fetched_at"),
        F.max(F.when(seq1, F.col("status"))).alias("seq1_status"),
        F.max(F.when(seq1, body_hash(pages))).alias("seq1_sha256"),
        F.max(F.when(seq1, header("response_headers", "etag"))).alias("seq1_etag"),
        F.max(F.when(seq1, header("response_headers", "last-modified"))).alias("seq1_last_modified"),
        F.max(F.when(seq1, F.col("context"))).alias("seq1_context"),
    )
    ok = validation.select(*TRY, "ok")
    return (
        facts.join(ok, TRY, "left")
        .join(full_refresh_flags(run_requests), TRY, "left")
        .withColumn("ok", F.coalesce("ok", F.lit(False)))
        .withColumn("full_refresh", F.coalesce("full_refresh", F.lit(False)))
    )


def snapshot_change(facts: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    runs_ = facts.where(F.col("shape") == "notice_array").withColumn("_order_at", F.col("seq1_fetched_at"))
    runs_ = carry_last(
        runs_, ["source"], ORDER, F.when(F.col("ok"), F.col("seq1_sha256")), "previous_sha256",
        F.to_date("_order_at"),
    )
    runs_ = with_stored(runs_, stored, "content_sha256")
    runs_ = runs_.withColumn("previous_sha256", F.coalesce("previous_sha256", "stored_content_sha256"))
    same = (F.col("seq1_sha256") == F.col("previous_sha256")) & ~F.col("full_refresh")
    same = F.coalesce(same, F.lit(False))
    return runs_.select(
        *TRY,
        F.col("seq1_sha256").alias("body_sha256"),
        "previous_sha256",
        F.when(same, "not_modified").otherwise("fetched").alias("decision"),
        F.when(same, "content_sha256_unchanged").alias("reason"),
    )


def validator_change(facts: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    r = facts.where(F.col("shape") == "counted_envelope").withColumn("_order_at", F.col("seq1_fetched_at"))
    bucket = F.to_date("_order_at")
    is_200 = F.col("seq1_status") == 200
    # The stored hash is always that of the last 200 run that passed validation:
    # an unchanged run would store the same hash again.
    r = carry_last(r, ["source"], ORDER, F.when(is_200 & F.col("ok"), F.col("seq1_sha256")), "_sha_before", bucket)
    r = with_stored(r, stored, "content_sha256", "etag", "last_modified")
    r = r.withColumn("_sha_before", F.coalesce("_sha_before", "stored_content_sha256"))
    unchanged = F.coalesce(is_200 & (F.col("seq1_sha256") == F.col("_sha_before")) & ~F.col("full_refresh"), F.lit(False))
    r = r.withColumn(
        "decision", F.when((F.col("seq1_status") == 304) | unchanged, "not_modified").otherwise("fetched")
    ).withColumn(
        "reason",
        F.when(F.col("seq1_status") == 304, "http_304_not_modified").when(unchanged, "content_sha256_unchanged"),
    )
    replaces = (F.col("decision") == "fetched") & F.col("ok")
    merges = F.col("reason") == "content_sha256_unchanged"
    for name, col in (("etag", "seq1_etag"), ("last_modified", "seq1_last_modified")):
        setter = F.when(replaces, F.struct(F.col(col).alias("v"))).when(
            merges & F.col(col).isNotNull(), F.struct(F.col(col).alias("v"))
        )
        r = carry_last(r, ["source"], ORDER, setter, f"_{name}", bucket, inclusive=True)
        r = r.withColumn(f"_{name}", F.coalesce(f"_{name}", F.struct(F.col(f"stored_{name}").alias("v"))))
    sha_after = F.when(replaces, F.col("seq1_sha256")).otherwise(F.col("_sha_before"))
    return r.select(
        *TRY,
        "decision",
        "reason",
        F.col("_etag.v").alias("etag_after"),
        F.col("_last_modified.v").alias("last_modified_after"),
        sha_after.alias("content_sha256_after"),
    )


def feed_hashes(pages: DataFrame) -> DataFrame:
    """One row per RSS feed response of an effective try with its body hash."""
    return pages.where(F.col("shape") == "rss").select(
        *TRY, F.get_json_object("context", "$.feed").alias("feed"), body_hash(pages).alias("feed_sha256")
    )


def multi_feed_change(pages: DataFrame, facts: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    order = facts.select(*TRY, F.col("first_fetched_at").alias("_order_at"), "ok", "full_refresh")
    feeds = feed_hashes(pages).join(order, TRY, "inner")
    feeds = carry_last(
        feeds, ["source", "feed"], ORDER, F.when(F.col("ok"), F.col("feed_sha256")), "_applied",
        F.to_date("_order_at"),
    )
    feeds = with_stored(feeds, stored, "feed_sha256")
    applied = F.coalesce(F.col("_applied"), F.col("stored_feed_sha256")[F.col("feed")])
    changed = F.coalesce(F.col("feed_sha256") != applied, F.lit(True))
    per_run = feeds.groupBy(*TRY).agg(
        F.count(F.lit(1)).alias("feeds"),
        F.array_sort(F.collect_list(F.when(changed, F.col("feed")))).alias("changed_feeds"),
        F.max("full_refresh").alias("full_refresh"),
    )
    unchanged = (F.size("changed_feeds") == 0) & ~F.col("full_refresh")
    return per_run.select(
        *TRY,
        F.col("feeds").cast("bigint"),
        "changed_feeds",
        F.when(unchanged, "not_modified").otherwise("fetched").alias("decision"),
        F.when(unchanged, "all_feed_hashes_unchanged").alias("reason"),
    )


def applied_feed_state(pages: DataFrame, facts: DataFrame) -> DataFrame:
    """Per RSS source: the last applied hash of every feed, as a map."""
    ok_runs = facts.where(F.col("ok")).select(*TRY, F.col("first_fetched_at").alias("_order_at"))
    last = (
        feed_hashes(pages)
        .join(ok_runs, TRY, "inner")
        .groupBy("source", "feed")
        .agg(F.max_by("feed_sha256", F.struct(*ORDER)).alias("feed_sha256"))
    )
    return last.groupBy("source").agg(F.map_from_entries(F.collect_list(F.struct("feed", "feed_sha256"))).alias("feeds"))


def decisions(pages: DataFrame, facts: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Per effective try: fetched or not_modified, with the reason, for every shape.

    ``stored`` has the state that each source's earlier runs left, if these are not among ``facts``.
    """
    snap = snapshot_change(facts, stored).select(*TRY, "decision", "reason")
    valid = validator_change(facts, stored).select(*TRY, "decision", "reason")
    multi = multi_feed_change(pages, facts, stored).select(*TRY, "decision", "reason")
    changed = snap.unionByName(valid).unionByName(multi)
    return facts.select(*TRY).join(changed, TRY, "left").select(
        *TRY, F.coalesce("decision", F.lit("fetched")).alias("decision"), "reason"
    )


def last_applied_snapshot(facts: DataFrame) -> DataFrame:
    """Per notice-array source: the body hash of the last run that passed validation."""
    ok = facts.where((F.col("shape") == "notice_array") & F.col("ok"))
    return ok.groupBy("source").agg(
        F.max_by("seq1_sha256", F.struct("seq1_fetched_at", "pipeline_run_id")).alias("content_sha256")
    )


def last_validators(facts: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Per counted-envelope source: validators and hash after its last run."""
    v = validator_change(facts, stored).join(facts.select(*TRY, "seq1_fetched_at"), TRY, "inner")
    pos = F.struct("seq1_fetched_at", "pipeline_run_id")
    return v.groupBy("source").agg(
        F.max_by(F.struct("etag_after", "last_modified_after", "content_sha256_after"), pos).alias("s")
    ).select(
        "source",
        F.col("s.etag_after").alias("etag"),
        F.col("s.last_modified_after").alias("last_modified"),
        F.col("s.content_sha256_after").alias("content_sha256"),
    )

