"""A training corpus from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the documents that the stage before kept and the folder of the source
tables. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.decontamination import benchmark_overlap, is_contaminated
from feedlake.llm.mixing import mix_sources
from feedlake.llm.queries import LEAST_QUALITY, SHARDS, quality_model
from feedlake.llm.sharding import shard_rows
from feedlake.llm.simhash import near_duplicates
from feedlake.llm.tables import saved, unused_name


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the compression classifier rejects."""
    return docs.where(quality_model(spark, docs, sf_dir).score(docs["text"]) >= LEAST_QUALITY)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each SimHash group: the one with the smallest id, or of the smallest text hash without ids.

    Documents are known by id and text, so others that share an id stay. Of repeated rows one stays.
    """
    copy = unused_name(docs, "copy")
    # Those without an id come last.
    key = F.struct(docs["doc_id"].isNull().alias("unnamed"), docs["doc_id"].alias("id"), F.xxhash64(docs["doc_id"], docs["text"]).alias("hash"))
    named = docs.withColumn(copy, key)
    found = near_duplicates(named, copy, "text").groupBy(copy).agg(F.min("component_id").alias("kept"), F.count("*").alias("rows"))
    found = saved(found.where((F.col(copy) != F.col("kept")) | (F.col("rows") > 1)))
    single = named.join(found, copy, "left_anti")
    repeated = named.join(found.where(F.col(copy) == F.col("kept")), copy, "left_semi").dropDuplicates([copy])
    return single.unionByName(repeated).select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages are a twentieth or more."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    overlap = unused_name(docs, "overlap")
    return benchmark_overlap(docs, "text", benchmark, "item_id", "text", overlap).where(~is_contaminated(overlap)).drop(overlap)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target shares."""
    mix = unused_name(docs, "mix")
    mixed = mix_sources(docs, "doc_id", "text", "source", mix).where(f"`{mix}`.copies > 0")
    return mixed.withColumn(mix, F.explode(F.array_repeat(F.lit(0), F.col(f"{mix}.copies")))).drop(mix)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle all documents into shards of equal row counts."""
    return shard_rows(docs, SHARDS)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
