"""Mixing text sources to target weights by exact word budgets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.tables import saved, unused_name

WORD = r"[^\x20\x09-\x0D]+"
# Ranges into which the random keys of a source are cut, as a power of two.
RANGE_BITS = 12


def word_count(texts: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(texts, F.lit(WORD)), F.lit(0)).cast("long")


def _hash_key(docs: DataFrame, id_col: str, text_col: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), docs[id_col], docs[text_col])


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_epochs: int) -> DataFrame:
    """Target of each source: its share by weight of all words, up to a number of epochs.

    ``sizes`` has ``source`` and ``source_size``, one row per source. Weights go to the sources in
    code-point order, null last, and repeat. What a source can't take is shared among the others by
    weight: with the sources in order of the level at which they fill up, the level of the
    others follows from one running sum.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    full = F.col("source_size").cast("double") * most_epochs
    by_level = Window.orderBy("fills_at", "source")
    everything = Window.partitionBy()
    return (
        sizes.withColumn("weight", weight.cast("double"))
        .withColumn("most", full)
        .withColumn("fills_at", F.col("most") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("filled", F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("most"))
        .withColumn("sharing", F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        .withColumn("level", (F.col("total") - F.col("filled")) / F.col("sharing"))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "level"))).over(everything)["level"])
        .select("source", "source_size", F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most")).alias("target"))
    )


def mixing_plan(docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: tuple[int, ...], most_epochs: int, seed: int) -> DataFrame:
    """One row per source: its target, the whole epochs in it and where the last epoch is cut.

    Documents are ordered by a random key within their source. Word counts are summed by
    ranges of the key, the ranges' running sums give the one range in which the budget ends, and only
    that range is sorted to find ``last_key``.
    """
    sized = saved(docs.select(docs[source_col].alias("source"), word_count(docs[text_col]).alias("size"), _hash_key(docs, id_col, text_col, seed).alias("key")))
    sized = sized.withColumn("range", F.shiftright("key", 64 - RANGE_BITS))
    ranges = saved(sized.groupBy("source", "range").agg(F.sum("size").alias("range_size")))
    budgets = saved(
        source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, most_epochs)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    )
    before = F.sum("range_size").over(Window.partitionBy("source").orderBy("range")) - F.col("range_size")
    placed = ranges.withColumn("before", before)
    cut = saved(
        placed.join(budgets.select(F.col("source").alias("of"), "rest"), F.col("source").eqNullSafe(F.col("of")))
        .where("before < rest AND rest <= before + range_size")
        .select("of", F.col("range").alias("cut_range"), (F.col("rest") - F.col("before")).alias("left_over"))
    )
    # A document goes in if at least half of it fits the budget.
    reached = F.sum("size").over(Window.partitionBy("of").orderBy("key"))
    last = (
        sized.join(cut, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("cut_range")))
        .withColumn("fits", reached - F.col("size") / 2 <= F.col("left_over"))
        .groupBy("of", "cut_range")
        .agg(F.max(F.when(F.col("fits"), F.col("key"))).alias("last_key"))
    )
    return saved(
        budgets.join(last, F.col("source").eqNullSafe(F.col("of")), "left").select("source", "source_size", "target", "epochs", "cut_range", "last_key")
    )


def mix_sources(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    source_col: str,
    into: str,
    weights: tuple[int, ...] = (1, 2, 3),
    most_epochs: int = 3,
    seed: int = 11,
) -> DataFrame:
    """Decide how often each document enters a mix of as many words as the input has.

    Sources weigh ``weights`` in code-point order (null last, repeating), but none gives more
    than ``most_epochs`` times its words. A source's documents are all taken once per whole epoch in its
    target; a part of them, random but the same in every run, is taken once more, so that the words taken
    differ from the target by at most half a document.

    All rows are returned with a struct ``into`` of ``size``, ``source_size``, ``target`` and ``copies``,
    which replaces a column of that name. Texts don't move between tasks.
    Null and blank texts have size 0 and follow the epochs of their source. Rows with equal id and
    text are taken alike. An empty table gives no rows.
    """
    plan = mixing_plan(docs, id_col, text_col, source_col, weights, most_epochs, seed)
    part = unused_name(docs, "mixing_plan")
    key = _hash_key(docs, id_col, text_col, seed)
    plan = plan.select(F.struct(*plan.columns).alias(part))
    place = F.shiftright(key, 64 - RANGE_BITS)
    once_more = (place < F.col(f"{part}.cut_range")) | ((place == F.col(f"{part}.cut_range")) & (key <= F.col(f"{part}.last_key")))
    mixed = F.struct(
        word_count(docs[text_col]).alias("size"),
        F.col(f"{part}.source_size").alias("source_size"),
        F.col(f"{part}.target").alias("target"),
        (F.col(f"{part}.epochs") + F.when(once_more, 1).otherwise(0)).cast("int").alias("copies"),
    )
    joined = docs.join(plan, docs[source_col].eqNullSafe(F.col(f"{part}.source")))
    return joined.withColumn(into, mixed).drop(part)
