"""Provider field types: per-run inference, drift across runs, and typed (wide) records.

Each record's top-level values are typed once (in Arrow batches). Types merge in
any order, first within each partition and then per run and field. Conflicts, 64-bit overflow
and empty objects fall back to JSON text, and all-null parts become STRING.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions.columns import LINEAGE_COLUMNS
from feedlake.functions.payload import merge_encoded, merged_field_type, record_field_types
from feedlake.operators.parse import readable

# Fields of this many runs are held at once while a partition's records are typed.
HELD_FIELDS = 10_000


def _record_types(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One type per field and run for the records of a partition, the record being the last column."""
    merged: dict[tuple, str] = {}
    names = []
    for batch in batches:
        names = [*batch.columns[:-1], "field", "type"]
        for *keys, record in batch.itertuples(index=False, name=None):
            for field, seen in record_field_types(record) if record is not None else ():
                key = (*keys, field)
                merged[key] = merge_encoded(merged[key], seen) if key in merged else seen
        if len(merged) > HELD_FIELDS:
            yield pd.DataFrame([(*key, seen) for key, seen in merged.items()], columns=names)
            merged.clear()
    if merged:
        yield pd.DataFrame([(*key, seen) for key, seen in merged.items()], columns=names)


def _merge_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The Spark type of each field, from rows in order of their keys; only one field's type is held at a time."""
    key, merged, names = None, "", []
    for batch in batches:
        names = [*batch.columns[:-1], "spark_type", "as_text"]
        done = []
        for *own, seen in batch.itertuples(index=False, name=None):
            if own == key:
                merged = merge_encoded(merged, seen)
                continue
            if key is not None:
                done.append((*key, *merged_field_type([merged])))
            key, merged = own, seen
        yield pd.DataFrame(done, columns=names)
    if key is not None:
        yield pd.DataFrame([(*key, *merged_field_type([merged]))], columns=names)


def merged_types(records: DataFrame, keys: list[str]) -> DataFrame:
    """One type per (keys, field) over the records' top-level keys.

    Types are merged where the records lie, then once more per field, so that no
    task holds more than the merged types, however much the records differ.
    """
    by = ", ".join(f"{key} string" for key in [*keys, "field"])
    partial = records.select(*keys, "record").mapInPandas(_record_types, f"{by}, type string")
    together = partial.repartition(*keys, "field").sortWithinPartitions(*keys, "field")
    return together.mapInPandas(_merge_sorted, f"{by}, spark_type string, as_text boolean")


def stabilize_types(records: DataFrame) -> DataFrame:
    """One inferred Spark type per (source, pipeline_run_id, field)."""
    keys = ["source", "pipeline_run_id"]
    types = merged_types(records, keys)
    lineage = F.array(*[F.lit(c) for c in LINEAGE_COLUMNS])
    same_name = Window.partitionBy(*keys, F.lower("field"))
    collision = F.array_contains(lineage, F.col("field")) | (F.count(F.lit(1)).over(same_name) > 1)
    return types.select(*keys, "field", "spark_type", "as_text", collision.alias("collision"))


def schema_drift_report(types: DataFrame, run_order: DataFrame) -> DataFrame:
    """Per source, field and type: runs with that type, first and last of them, type count."""
    t = types.join(run_order, ["source", "pipeline_run_id"], "inner")
    pos = F.struct("first_fetched_at", "pipeline_run_id")
    per_type = t.groupBy("source", "field", "spark_type").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min_by("pipeline_run_id", pos).alias("first_run_id"),
        F.max_by("pipeline_run_id", pos).alias("last_run_id"),
    )
    return per_type.withColumn(
        "types", F.count(F.lit(1)).over(Window.partitionBy("source", "field")).cast("bigint")
    ).select("source", "field", "spark_type", F.col("runs").cast("bigint"), "first_run_id", "last_run_id", "types")


def source_field_types(records: DataFrame) -> DataFrame:
    """One common type per (source, field) across all of the source's runs."""
    return merged_types(records, ["source"])


def source_schemas(spark: SparkSession, field_types_df: DataFrame, reserved: tuple[str, ...] = ()) -> dict[str, T.StructType]:
    """Per source, the struct of its provider fields (schema metadata only).

    Fields whose names collide with lineage or ``reserved`` columns or, ignoring case, with
    another field are left out of the typed columns; they stay in the record text.
    """
    lineage_lower = {c.lower() for c in (*LINEAGE_COLUMNS, *reserved)}
    rows = field_types_df.select("source", "field", "spark_type").collect()
    by_source: dict[str, list[tuple[str, str]]] = {}
    for r in rows:
        by_source.setdefault(r["source"], []).append((r["field"], r["spark_type"]))
    schemas = {}
    for source, fields in by_source.items():
        counts: dict[str, int] = {}
        for name, _ in fields:
            counts[name.lower()] = counts.get(name.lower(), 0) + 1
        kept = [
            T.StructField(name, T.DataType.fromDDL(ddl))
            for name, ddl in sorted(fields)
            if counts[name.lower()] == 1 and name.lower() not in lineage_lower
        ]
        schemas[source] = T.StructType(kept)
    return schemas


def common_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """The type that holds the values of both columns; STRING where only text can."""
    if a == b:
        return a
    if {type(a), type(b)} == {T.LongType, T.DoubleType}:
        return T.DoubleType()
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(common_type(a.elementType, b.elementType))
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        fields = {field.name: field.dataType for field in a}
        for field in b:
            fields[field.name] = common_type(fields.get(field.name, field.dataType), field.dataType)
        return T.StructType([T.StructField(name, kind) for name, kind in sorted(fields.items())])
    return T.StringType()


def as_type(value: Column, own: T.DataType, target: T.DataType) -> Column:
    """A column in the common type that ``common_type`` found for it; fields that it lacks are null."""
    if own == target:
        return value
    if isinstance(own, T.ArrayType) and isinstance(target, T.ArrayType):
        return F.transform(value, lambda item: as_type(item, own.elementType, target.elementType))
    if isinstance(own, T.StructType) and isinstance(target, T.StructType):
        kinds = {field.name: field.dataType for field in own}
        fields = [
            (as_type(value.getField(f.name), kinds[f.name], f.dataType) if f.name in kinds else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in target
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return F.to_json(value) if isinstance(own, (T.ArrayType, T.StructType)) else value.cast(target)


def union_typed(parts: list[DataFrame]) -> DataFrame:
    """All rows of frames whose columns may differ in type, or be missing; names that differ only in case are one column."""
    common: dict[str, tuple[str, T.DataType]] = {}
    for part in parts:
        for field in part.schema:
            name, kind = common.get(field.name.lower(), (field.name, field.dataType))
            common[field.name.lower()] = name, common_type(kind, field.dataType)
    aligned = []
    for part in parts:
        own = {field.name.lower(): field for field in part.schema}
        columns = []
        for key, (name, kind) in common.items():
            value = as_type(part[f"`{own[key].name}`"], own[key].dataType, kind) if key in own else F.lit(None).cast(kind)
            columns.append(value.alias(name))
        aligned.append(part.select(*columns))
    return reduce(DataFrame.union, aligned)


def widen(records: DataFrame, schema: T.StructType, lineage: list[str] | None = None) -> DataFrame:
    """Lineage columns plus one typed column per provider field, null where absent."""
    cols = lineage if lineage is not None else list(LINEAGE_COLUMNS)
    parsed = readable(records).withColumn("_wide", F.from_json("record", schema))
    return parsed.select(*cols, *[F.col("_wide").getField(f.name).alias(f.name) for f in schema.fields])
