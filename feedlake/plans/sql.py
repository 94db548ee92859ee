"""The lake as Spark SQL views.

Views registered (temporary, per session):

* ``bronze_<source>``: committed records of one source, provider fields typed
  with one common type per field across its runs;
* ``bronze_all``: the lineage columns of every source's committed records;
* ``bronze_manifests``: the commit markers;
* ``ingestion_metrics``: one metrics row per source and run;
* ``ingestion_runs``: one summary row per run ID across its sources;
* ``ingestion_state``: the current state of every configured source.

Record views read the lake's typed files when queried. They show the runs committed when
they were registered; register again to refresh.
Every view has its full schema even when it holds no rows.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from feedlake.functions.columns import LINEAGE_COLUMNS
from feedlake.operators import lake as lake_ops
from feedlake.operators import metrics, state
from feedlake.plans.context import RunHistory
from feedlake.session import materialize
from feedlake.sources import bronze
from feedlake.sources.landed import Landed

DEFAULT_SQL = (
    "SELECT _source, count(*) AS records, count(DISTINCT _source_job_id) AS distinct_jobs "
    "FROM bronze_all GROUP BY _source ORDER BY _source"
)


def view_name(source: str) -> str:
    return "bronze_" + re.sub(r"[^A-Za-z0-9_]", "_", source)


def ops_frames(landed: Landed) -> dict[str, DataFrame]:
    """Manifests, per-run metrics, run summaries and source state."""
    h = RunHistory(landed)
    m = metrics.source_run_metrics(landed.stage_events)
    return {
        "bronze_manifests": landed.run_manifests,
        "ingestion_metrics": m,
        "ingestion_runs": metrics.run_summary(landed.run_requests, m),
        "ingestion_state": state.current_state(landed.sources, h.commits, landed.stage_events),
    }


def register_lake_views(spark: SparkSession, lake: str, sources: list[str], manifests: DataFrame | None = None) -> list[str]:
    """Register views over the written files of a lake, and return their names.

    Nothing is copied: a query opens only files of the committed runs of the sources it names. ``manifests`` names these
    runs, if not the lake's own do.
    """
    typed = bronze.read_typed_sources(spark, lake, sources, manifests)
    for source, rows in typed.items():
        rows.createOrReplaceTempView(view_name(source))
    lineage = [rows.select(*LINEAGE_COLUMNS) for rows in typed.values()]
    everything = reduce(DataFrame.union, lineage) if lineage else spark.createDataFrame([], bronze.lineage_schema())
    everything.createOrReplaceTempView("bronze_all")
    return ["bronze_all", *map(view_name, typed)]


def register_views(spark: SparkSession, landed: Landed, lake: str) -> list[str]:
    """Write the committed runs of the landed tables to a new lake folder and register all views."""
    committed = lake_ops.committed_records(landed.responses, landed.run_manifests, landed.sources)
    bronze.write_bronze(spark, materialize(committed).select(*lake_ops.RECORD_COLUMNS), landed.sources, lake, by_run=False)
    sources = [row["source"] for row in landed.sources.select("source").where("source IS NOT NULL").distinct().collect()]
    names = register_lake_views(spark, lake, sources, landed.run_manifests)
    for name, frame in ops_frames(landed).items():
        frame.createOrReplaceTempView(name)
        names.append(name)
    return names


def lake_sql(spark: SparkSession, landed: Landed, lake: str, sql: str = DEFAULT_SQL) -> DataFrame:
    register_views(spark, landed, lake)
    return spark.sql(sql)


def ops_views(spark: SparkSession, landed: Landed) -> DataFrame:
    """One row per operational view: its name, column count and row count."""
    rows = []
    for name, frame in ops_frames(landed).items():
        frame.createOrReplaceTempView(name)
        rows.append((name, len(frame.columns), frame.count()))
    return spark.createDataFrame(rows, "view string, columns int, rows long")
