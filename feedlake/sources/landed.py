"""Readers for the landed input tables of a feed lake.

The inputs are plain Parquet tables, one per name: the configured ``sources``,
the ``run_requests`` of every try, the ``responses`` archive of accepted HTTP
responses, the ``attempts`` log of every HTTP attempt, the ``stage_events``
log of earlier processing and the ``run_manifests`` commit markers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("sources", "run_requests", "responses", "attempts", "stage_events", "run_manifests")
# Compressed bytes that one batch of a stream takes in.
BATCH_BYTES = 1 << 30


class Landed:
    """Lazy access to the landed tables stored under one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.base}/{name}.parquet")

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """The table read as a stream of files (a folder, or the single file itself).

        A batch takes files up to ``BATCH_BYTES``, or ``files_per_batch`` of them. Every batch has costs of its own, such as
        reading other tables, so their number must not follow the number of files.
        """
        schema = self.table(name).schema
        path = f"{self.base}/{name}.parquet"
        if not os.path.isdir(path):
            path = f"{self.base}/{name}.parque[t]"
        limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
        return self.spark.readStream.schema(schema).option(*limit).parquet(path)

    @property
    def sources(self) -> DataFrame:
        return self.table("sources")

    @property
    def run_requests(self) -> DataFrame:
        return self.table("run_requests")

    @property
    def responses(self) -> DataFrame:
        return self.table("responses")

    @property
    def attempts(self) -> DataFrame:
        return self.table("attempts")

    @property
    def stage_events(self) -> DataFrame:
        return self.table("stage_events")

    @property
    def run_manifests(self) -> DataFrame:
        return self.table("run_manifests")
