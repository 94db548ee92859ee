"""Run keys, de-duplicated responses and each run's effective try."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RUN = ["source", "pipeline_run_id"]
TRY = RUN + ["try_number"]
RESPONSE_KEY = TRY + ["seq"]


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Landed responses with exact repeats removed, every try kept.

    The table is hash-partitioned once by run, so removing repeats, finding
    each run's effective try and every later per-run step reuse that layout.
    Of repeats that differ only in landing time, the earliest landing counts.
    """
    w = Window.partitionBy(*RESPONSE_KEY).orderBy(F.col("landed_at").asc())
    return (
        responses.repartition(*RUN)
        .withColumn("_copy", F.row_number().over(w))
        .where(F.col("_copy") == 1)
        .drop("_copy")
    )


def effective_responses(distinct: DataFrame) -> DataFrame:
    """Responses of each run's effective try: the highest try_number landed."""
    w = Window.partitionBy(*RUN)
    return (
        distinct.withColumn("_effective_try", F.max("try_number").over(w))
        .where(F.col("try_number") == F.col("_effective_try"))
        .drop("_effective_try")
    )


def committed_responses(distinct: DataFrame, manifests: DataFrame) -> DataFrame:
    """Responses of the try each committed run's manifest names."""
    committed = manifests.select(*TRY).distinct()
    return distinct.join(committed, TRY, "left_semi")


def try_spans(responses: DataFrame) -> DataFrame:
    """Per try: first and last fetched_at, and the fetched_at of its seq 1 response."""
    return responses.groupBy(*TRY).agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.min(F.when(F.col("seq") == 1, F.col("fetched_at"))).alias("seq1_fetched_at"),
    )
