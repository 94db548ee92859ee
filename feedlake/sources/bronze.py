"""The bronze lake on storage: typed record tables, manifests and append-only logs.

Layout under one lake folder::

    bronze/source=<source>/ingestion_date=<date>/run_id=<slug>/   zstd Parquet, typed provider columns
    archive/src=<source>/day=<date>/run=<slug>/try=<n>/    gzip JSON Lines response archive
    quarantine/source=<source>/ingestion_date=<date>/      unusable responses, bytes kept
    manifests/                                              one row per committed run
    job_ids/                                                distinct job IDs of each run that a pass took in
    outcomes/                                               what each pass decided, before it commits anything
    state/                                                  version and incremental state of a source after each pass
    schemas/                                                column types that each run was written in
    taken/                                                  runs whose effect the stored state holds
    passes/                                                 passes that ended
    ingest_log/                                             one row per processed run (outcome, state version)
    metrics/                                                one row per processed run

Record partitions are replaced with dynamic partition overwrite, so a retried
run replaces whatever an earlier, uncommitted attempt left. A run becomes
visible only when its manifest row exists; manifests are written last, after
the records read back intact.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from feedlake.functions.columns import LINEAGE_COLUMNS, run_slug
from feedlake.operators import schema as schema_ops
from feedlake.session import has_data, write_folders

# A written file as it reads back; its key is relative to the lake.
FILE = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("sha256", T.StringType()),
    ]
)
STATE_AFTER = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("watermark", T.LongType()),
        T.StructField("cursor", T.StringType()),
        T.StructField("high_mark", T.LongType()),
    ]
)
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("pipeline_run_id", T.StringType()),
        T.StructField("ingestion_date", T.DateType()),
        T.StructField("try_number", T.IntegerType()),
        T.StructField("mode", T.StringType()),
        T.StructField("manifest_version", T.IntegerType()),
        T.StructField("records_written", T.LongType()),
        T.StructField("requests", T.LongType()),
        T.StructField("columns", T.ArrayType(T.StringType())),
        T.StructField("new_records", T.LongType()),
        T.StructField("previously_seen_records", T.LongType()),
        T.StructField("records_key", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("files", T.ArrayType(FILE)),
        T.StructField("state_version_before", T.LongType()),
        T.StructField("state_after", STATE_AFTER),
        T.StructField("pass_id", T.StringType()),
    ]
)

STATE_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("last_run_id", T.StringType()),
        T.StructField("watermark", T.LongType()),
        T.StructField("cursor", T.StringType()),
        T.StructField("high_mark", T.LongType()),
        T.StructField("etag", T.StringType()),
        T.StructField("last_modified", T.StringType()),
        T.StructField("content_sha256", T.StringType()),
        T.StructField("feed_sha256", T.MapType(T.StringType(), T.StringType())),
        T.StructField("pass_id", T.StringType()),
    ]
)

JOB_IDS_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in ("source", "pipeline_run_id", "source_job_id", "pass_id")])
TAKEN_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in ("source", "pipeline_run_id", "pass_id")])
SCHEMAS_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("ingestion_date", T.DateType()),
        T.StructField("pipeline_run_id", T.StringType()),
        T.StructField("schema", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)
PASSES_SCHEMA = T.StructType([T.StructField("pass_id", T.StringType())])

LOG_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("pipeline_run_id", T.StringType()),
        T.StructField("try_number", T.IntegerType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("records_written", T.LongType()),
        T.StructField("new_records", T.LongType()),
        T.StructField("previously_seen_records", T.LongType()),
        T.StructField("state_version_after", T.LongType()),
        T.StructField("order_at", T.TimestampType()),
        T.StructField("pass_id", T.StringType()),
    ]
)


# Folder columns of a written run, and the column that holds each record in full.
PARTITION_COLUMNS = ("source", "ingestion_date", "run_id")
RECORD_TEXT = "_record"
# Keeps files small enough to be hashed whole.
ROWS_PER_FILE = 100_000


def records_key() -> F.Column:
    """Object key of a run's records: bronze/<source>/ingestion_date=<d>/run_id=<slug>/records.parquet."""
    return F.concat(
        F.lit("bronze/"), F.col("source"), F.lit("/ingestion_date="), F.date_format("ingestion_date", "yyyy-MM-dd"),
        F.lit("/run_id="), run_slug("pipeline_run_id"), F.lit("/records.parquet"),
    )


def table_path(lake: str, name: str) -> str:
    return f"{lake.rstrip('/')}/{name}"


def bronze_path(lake: str) -> str:
    return table_path(lake, "bronze")


def read_table(spark: SparkSession, lake: str, name: str, schema: T.StructType) -> DataFrame:
    """A lake table, or an empty frame with its full schema when nothing was written yet."""
    path = table_path(lake, name)
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not _is_missing(error):
            raise
        return spark.createDataFrame([], schema)


def write_bronze(spark: SparkSession, records: DataFrame, shapes: DataFrame, lake: str, by_run: bool = True) -> list[str]:
    """Write records as typed, zstd Parquet partitioned by source, ingestion date and run slug.

    ``records`` holds the lineage columns and the record text; ``shapes``
    maps each source to its feed shape. Provider columns get one type per
    shape, common to all its sources and runs (a field whose type drifts is
    widened to DOUBLE or kept as text), so the number of write jobs stays at
    the number of shapes however many feeds are configured. The full record text
    is written beside them, so fields whose names a column of the lake has taken are not lost.

    ``by_run=False`` partitions by source only, for a lake that is written once, from all of its runs. No run of it will be
    replaced on its own, and so many folders take longer to write and to list than their records do.
    """
    from feedlake.operators.parse import source_dimension

    dim = source_dimension(shapes).select(F.col("source").alias("_source"), "shape")
    keyed = records.join(dim, "_source", "inner")
    types = schema_ops.source_field_types(keyed.select(F.col("shape").alias("source"), "record"))
    schemas = schema_ops.source_schemas(spark, types, (*PARTITION_COLUMNS, RECORD_TEXT))
    # Shapes share no source and so no folder: one must not take another's for data of an earlier write.
    replace = has_data(spark, bronze_path(lake))
    for shape in sorted(schemas):
        rows = keyed.where(F.col("shape") == shape)
        wide = schema_ops.widen(rows.withColumn(RECORD_TEXT, F.col("record")), schemas[shape], [*LINEAGE_COLUMNS, RECORD_TEXT])
        runs = rows.select(F.col("_source").alias("source"), F.col("_ingestion_date").alias("ingestion_date"), F.col("_pipeline_run_id").alias("pipeline_run_id")).distinct()
        runs = runs.withColumns({"schema": F.lit(wide.schema.json()), "written_at": F.current_timestamp()})
        runs.write.mode("append").parquet(table_path(lake, "schemas"))
        if not by_run:
            whole = wide.withColumn("source", F.col("_source")).hint("rebalance", "source").write.mode("overwrite" if replace else "append")
            whole.options(partitionOverwriteMode="dynamic", compression="zstd", maxRecordsPerFile=ROWS_PER_FILE).partitionBy("source").parquet(bronze_path(lake))
            continue
        wide = wide.withColumns(
            {
                "source": F.col("_source"),
                "ingestion_date": F.col("_ingestion_date"),
                "run_id": run_slug("_pipeline_run_id"),
            }
        )
        write_folders(wide, bronze_path(lake), list(PARTITION_COLUMNS), "parquet", replace, compression="zstd", maxRecordsPerFile=ROWS_PER_FILE)
    return sorted(schemas)


def _is_missing(error: AnalysisException) -> bool:
    """True for a path without any data; other failures must not pass for an empty table."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_written(spark: SparkSession, lake: str, runs: DataFrame | None = None) -> DataFrame:
    """Lineage columns and record text of every bronze record written under the lake, or of the given runs only.

    ``runs`` needs ``source``, ``ingestion_date`` and ``pipeline_run_id``, and each must have been written; no other run's folder is opened.
    """
    schema = lineage_schema().add(RECORD_TEXT, T.StringType())
    folders = [bronze_path(lake)] if runs is None else run_folders(runs, lake)
    if not folders:
        return spark.createDataFrame([], schema)
    try:
        # The records hold all that the folders' names say, so these are not parsed.
        return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*folders)
    except AnalysisException as error:
        if not _is_missing(error):
            raise
        return spark.createDataFrame([], schema)


def written_files(spark: SparkSession, lake: str, runs: DataFrame | None = None) -> DataFrame:
    """The files of each given run, or of all, with their sizes, rows and SHA-256, all read back from storage."""
    folders = [bronze_path(lake)] if runs is None and has_data(spark, bronze_path(lake)) else run_folders(runs, lake) if runs is not None else []
    if not folders:
        return spark.createDataFrame([], MANIFEST_SCHEMA).select("source", "pipeline_run_id", "files")
    path = F.col("_metadata.file_path").alias("path")
    held = spark.read.schema(lineage_schema()).option("recursiveFileLookup", "true").parquet(*folders).select(F.col("_source").alias("source"), F.col("_pipeline_run_id").alias("pipeline_run_id"), path)
    held = held.groupBy("source", "pipeline_run_id", "path").agg(F.count(F.lit(1)).alias("rows"))
    content = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(folders).select(path, F.col("length").alias("bytes"), F.sha2("content", 256).alias("sha256"))
    key = F.concat(F.lit("bronze/source="), F.substring_index("path", "/bronze/source=", -1)).alias("key")
    files = F.array_sort(F.collect_list(F.struct(key, "bytes", "rows", "sha256")))
    return held.join(content, "path").groupBy("source", "pipeline_run_id").agg(files.alias("files"))


def _stored_schemas(spark: SparkSession, lake: str, sources: list[str], runs: DataFrame | None = None) -> list[Row]:
    """The folders of some sources' written runs by the schema stored for them; ``runs`` narrows them to the runs it names.

    Where all runs of a source, or of one of its days, are wanted and have one schema, their common folder stands for them. So
    the number of folders doesn't follow the number of runs.
    """
    written = read_table(spark, lake, "schemas", SCHEMAS_SCHEMA).where(F.col("source").isin(sources)).withColumn("kind", F.md5("schema"))
    latest = written.groupBy("source", "ingestion_date", "pipeline_run_id").agg(F.max_by("kind", "written_at").alias("kind"))
    if runs is not None:
        wanted = runs.select("source", "pipeline_run_id", F.lit(True).alias("wanted")).distinct()
        latest = latest.join(wanted, ["source", "pipeline_run_id"], "left").withColumn("kind", F.when(F.col("wanted"), F.col("kind")))
    only = F.when(F.count("kind") == F.count(F.lit(1)), F.when(F.min("kind") == F.max("kind"), F.min("kind")))
    days = latest.groupBy("source", "ingestion_date").agg(only.alias("day_kind"))
    whole = days.groupBy("source").agg(F.when(F.count("day_kind") == F.count(F.lit(1)), F.min("day_kind") == F.max("day_kind")).alias("whole"))
    source_folder, day_folder = F.regexp_extract(run_folder(lake), "^(.*)/ingestion_date=", 1), F.regexp_extract(run_folder(lake), "^(.*)/run_id=", 1)
    folder = F.when(F.col("whole"), source_folder).when(F.col("day_kind").isNotNull(), day_folder).otherwise(run_folder(lake))
    placed = latest.where("kind IS NOT NULL").join(days, ["source", "ingestion_date"]).join(whole, "source").select("source", "kind", folder.alias("folder"))
    texts = written.groupBy("kind").agg(F.first("schema").alias("schema"))
    return placed.groupBy("source", "kind").agg(F.collect_set("folder").alias("folders")).join(texts, "kind").select("source", "schema", "folders").collect()


def _read_as(spark: SparkSession, schema_json: str, folders: list[str]) -> DataFrame:
    # The records hold all that the folders' names say, so these are not parsed.
    return spark.read.schema(T.StructType.fromJson(json.loads(schema_json))).option("recursiveFileLookup", "true").parquet(*folders)


def typed_parts(spark: SparkSession, lake: str, sources: list[str]) -> list[DataFrame]:
    """Bronze records of some sources in their typed columns, one frame for each schema that runs were written in.

    Files are grouped by the schema stored for their run, so a field whose type has changed between passes reads back
    without parsing any record again.
    """
    folders: dict[str, list[str]] = {}
    for row in _stored_schemas(spark, lake, sources):
        folders.setdefault(row["schema"], []).extend(row["folders"])
    return [_read_as(spark, schema, own) for schema, own in folders.items()]


def read_typed_sources(spark: SparkSession, lake: str, sources: list[str], manifests: DataFrame | None = None) -> dict[str, DataFrame]:
    """Committed records of each source in typed columns, each in one type that holds all its runs.

    A field that has been a number and text is text, and one that only some runs have is null in the others. Only files of
    a source's own committed runs are opened, and of them only the columns that a query uses. ``manifests`` names the committed
    runs, if not the lake's own do.
    """
    committed = read_table(spark, lake, "manifests", MANIFEST_SCHEMA) if manifests is None else manifests
    parts: dict[str, list[DataFrame]] = {source: [] for source in sources}
    for row in _stored_schemas(spark, lake, sources, committed):
        parts[row["source"]].append(_read_as(spark, row["schema"], row["folders"]))
    nothing = spark.createDataFrame([], lineage_schema().add(RECORD_TEXT, T.StringType()))
    return {source: schema_ops.union_typed(own) if own else nothing for source, own in parts.items()}


def read_bronze_lineage(spark: SparkSession, lake: str) -> DataFrame:
    """Lineage columns of every bronze record written under the lake."""
    return read_written(spark, lake).select(*LINEAGE_COLUMNS)


def read_bronze_source(spark: SparkSession, lake: str, source: str) -> DataFrame:
    """One source's typed bronze records (all runs written, committed or not).

    Files of different passes may hold a drifting field in different types, so
    the columns are typed anew, for all runs together, from the record text.
    """
    rows = read_written(spark, lake).where(F.col("_source") == source).withColumnRenamed(RECORD_TEXT, "record")
    types = schema_ops.source_field_types(rows.select(F.col("_source").alias("source"), "record"))
    schema = schema_ops.source_schemas(spark, types).get(source, T.StructType())
    return schema_ops.widen(rows, schema)


def lineage_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("_source", T.StringType()),
            T.StructField("_source_job_id", T.StringType()),
            T.StructField("_pipeline_run_id", T.StringType()),
            T.StructField("_ingestion_date", T.DateType()),
            T.StructField("_extracted_at", T.TimestampType()),
            T.StructField("_request_seq", T.IntegerType()),
            T.StructField("_request_url", T.StringType()),
            T.StructField("_request_context", T.StringType()),
            T.StructField("_record_index", T.IntegerType()),
            T.StructField("_record_sha256", T.StringType()),
        ]
    )


def row_digest(record_text: str) -> F.Column:
    """Order-independent content digest contribution of one bronze row, its whole record included."""
    return F.xxhash64(*[F.col(c) for c in LINEAGE_COLUMNS], F.col(record_text)).cast("decimal(38,0)")


def digests(rows: DataFrame, record_text: str) -> DataFrame:
    return rows.groupBy(
        F.col("_source").alias("source"), F.col("_pipeline_run_id").alias("pipeline_run_id")
    ).agg(F.count(F.lit(1)).alias("rows"), F.sum(row_digest(record_text)).alias("digest"))


def verify(expected: DataFrame, written: DataFrame) -> DataFrame:
    """Compare row counts and digests of what was meant with what reads back."""
    e = digests(expected, "record").withColumnRenamed("rows", "expected_rows").withColumnRenamed("digest", "_e")
    w = digests(written, RECORD_TEXT).withColumnRenamed("rows", "read_rows").withColumnRenamed("digest", "_w")
    j = e.join(w, ["source", "pipeline_run_id"], "left")
    read_rows = F.coalesce("read_rows", F.lit(0)).cast("bigint")
    match = F.coalesce(F.col("_e") == F.col("_w"), F.lit(False))
    return j.select(
        "source",
        "pipeline_run_id",
        F.col("expected_rows").cast("bigint"),
        read_rows.alias("read_rows"),
        match.alias("digest_match"),
        (match & (F.col("expected_rows") == read_rows)).alias("ok"),
    )


def append_new(df: DataFrame, lake: str, name: str, schema: T.StructType, keys: list[str], partition_by=None) -> None:
    """Append rows whose keys are not yet in the table; a repeated call adds nothing."""
    spark = df.sparkSession
    existing = read_table(spark, lake, name, schema).select(*keys)
    fresh = df.select(*[f.name for f in schema.fields]).join(existing, keys, "left_anti")
    path = table_path(lake, name)
    if partition_by and "ingestion_date" in partition_by:
        # Else every task would make a file for each day.
        write_folders(fresh, path, partition_by, "parquet", replace=False, compression="zstd")
        return
    if partition_by:
        fresh = fresh.hint("rebalance", *partition_by)
    writer = fresh.write.mode("append").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def upsert(df: DataFrame, lake: str, name: str, keys: list[str], partition_by: list[str]) -> None:
    """Insert or replace rows by key in a partitioned Parquet table.

    Only partitions that receive rows are rewritten: their old rows minus
    the replaced keys, plus the new rows. The merged rows are checkpointed
    first, so the overwrite never reads the files it replaces.
    """
    from feedlake.session import materialize

    spark = df.sparkSession
    path = table_path(lake, name)
    try:
        existing = spark.read.parquet(path)
    except AnalysisException as error:
        if not _is_missing(error):
            raise
        existing = None
    merged = df
    if existing is not None:
        touched = df.select(*partition_by).distinct()
        kept = existing.join(touched, partition_by, "left_semi").join(df.select(*keys), keys, "left_anti")
        merged = materialize(kept.unionByName(df.select(*existing.columns)))
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def committed_paths(spark: SparkSession, lake: str, source: str | None = None) -> list[str]:
    """Partition folders of the runs that have a manifest in the lake.

    Only these paths reach the driver (one per committed run), never records.
    """
    manifests = read_table(spark, lake, "manifests", MANIFEST_SCHEMA)
    if source is not None:
        manifests = manifests.where(F.col("source") == source)
    return run_folders(manifests, lake)


def run_folder(lake: str) -> F.Column:
    """Folder that holds the records of a run."""
    return F.concat(
        F.lit(bronze_path(lake) + "/source="), F.col("source"), F.lit("/ingestion_date="),
        F.date_format("ingestion_date", "yyyy-MM-dd"), F.lit("/run_id="), run_slug("pipeline_run_id"),
    )


def run_folders(runs: DataFrame, lake: str) -> list[str]:
    return [r[0] for r in runs.select(run_folder(lake).alias("p")).distinct().collect()]


def read_committed(spark: SparkSession, lake: str, source: str | None = None) -> DataFrame:
    """Lineage columns of committed bronze records only.

    Paths are chosen from the manifests before the scan, so files of
    uncommitted (possibly torn) runs are never opened. A lake with nothing
    committed gives an empty frame with the full lineage schema.
    """
    paths = committed_paths(spark, lake, source)
    if not paths:
        return spark.createDataFrame([], lineage_schema())
    return spark.read.option("basePath", bronze_path(lake)).parquet(*paths).select(*LINEAGE_COLUMNS)
