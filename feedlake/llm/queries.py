"""Corpus jobs over the ``documents``, ``embeddings`` and ``pages`` tables of a folder.

Each function takes the session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm import compression_quality, personal_data
from feedlake.llm.decontamination import benchmark_overlap, is_contaminated
from feedlake.llm.embedding_codes import near_duplicate_vectors
from feedlake.llm.filter_audit import failure_combinations, order_effects
from feedlake.llm.license_scan import find_licenses
from feedlake.llm.line_templates import drop_repeated_lines
from feedlake.llm.mixing import mix_sources
from feedlake.llm.sharding import shard_rows
from feedlake.llm.simhash import near_duplicates
from feedlake.llm.web_archive import archive_round_trip

SHARDS = 16
LEAST_QUALITY = 0.7


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _held_out(doc_id: Column) -> Column:
    """A quarter of the documents, whose labels are kept for measuring."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> compression_quality.CompressionModel:
    """The compression classifier, learnt from the labels that aren't held out."""
    labels = _table(spark, tables_dir, "labels")
    labels = labels.where(~_held_out(labels["doc_id"]))
    return compression_quality.train(docs, "doc_id", "text", labels, "doc_id", "quality")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near copies."""
    return near_duplicates(_table(spark, tables_dir, "documents"), "doc_id", "text")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails, IP addresses, card and phone numbers of every document, with their places.

    The counts and ``base_sha256`` cover what the formats verify; ``spans`` also has what the trees accept.
    """
    docs = _table(spark, tables_dir, "documents")
    found = personal_data.find_personal_data(docs.select("doc_id", "text"), "text", "found", personal_data.train(docs, "text"))
    counts = [
        F.size(F.filter("found.verified", _is_kind(number))).cast("long").alias(f"n_{kind}") for number, kind in enumerate(personal_data.KINDS)
    ]
    verified = F.sha2(personal_data.spans_as_text(F.col("found.verified")), 256)
    return found.select("doc_id", *counts, verified.alias("base_sha256"), personal_data.spans_as_text(F.col("found.spans")).alias("spans"))


def _is_kind(number: int):
    return lambda span: span["kind"] == number


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that earlier documents have already shown."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, "doc_id", "text", "lines").select("doc_id", "lines.*")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of every vector to others of cosine 0.9 or more, and the group they make."""
    return near_duplicate_vectors(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by target weight takes."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(docs, "doc_id", "text", "source", "mix")
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document in a uniform shuffle with equal row counts."""
    docs = _table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    dealt = shard_rows(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")), SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document from how well good and bad text compress it."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), quality_model(spark, docs, tables_dir).score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= LEAST_QUALITY, 1).otherwise(0))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and whether they are a twentieth of it."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = benchmark_overlap(docs, "text", _table(spark, tables_dir, "benchmark"), "item_id", "text", "overlap")
    items = F.col("overlap.items")
    return found.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"),
        is_contaminated("overlap").alias("contaminated"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses whose notices stand in each document."""
    return find_licenses(_table(spark, tables_dir, "documents").select("doc_id", "text"), "text", "licenses").select("doc_id", "licenses")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages as read back, by URL, from WARC archives written for them."""
    return archive_round_trip(_table(spark, tables_dir, "pages"), "page_id", "url", "html").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "intact"
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from the documents of each language, at every step of all their orders.

    A: under 200 words. B: less than half of the words are different. C: over 3% capital letters. D: a symbol of
    markup or code. E: the text of a document with a smaller id. Good and toxic documents are those so labelled.
    """
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    text = F.coalesce(docs["text"], F.lit(""))
    docs = docs.select("doc_id", "lang", text.alias("text"), F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "").alias("words"))
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    failures = {
        "A": F.size("words") < 200,
        "B": F.size(F.array_distinct("words")) * 100 < F.size("words") * 50,
        "C": capitals * 100 > F.length("text") * 3,
        "D": F.col("text").rlike("[#$%&*|]"),
    }
    marks = {"good": labels["quality"] == 1, "toxic": labels["toxic"] == 1}
    combinations = failure_combinations(docs, "doc_id", "text", "lang", failures, labels.select("doc_id", "quality", "toxic"), marks)
    return order_effects(combinations, [*failures, "E"], marks)
