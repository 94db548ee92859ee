"""Uniform shuffling of a table into shards of exact sizes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.tables import saved, unused_name

# Ranges of the second random order that are numbered apart within each shard.
SLOT_RANGES = 256


def communication_matrix(part_rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """How many rows each part sends to each shard in a uniform random shuffle.

    Shard sizes differ by at most one. Each part's counts are drawn from what the shards still
    lack by the multivariate hypergeometric law, so the matrix is distributed as if all rows had been shuffled at once.
    """
    rng = np.random.default_rng(seed)
    total = sum(part_rows)
    lacking = np.array([total // shards + (shard < total % shards) for shard in range(shards)], dtype=np.int64)
    matrix = []
    for rows in part_rows:
        drawn = rng.multivariate_hypergeometric(lacking, rows, method="marginals")
        lacking -= drawn
        matrix.append(drawn.tolist())
    return matrix


def shard_rows(table: DataFrame, shards: int, seed: int = 23, rows_per_part: int = 2_000_000, least_parts: int = 64) -> DataFrame:
    """Deal all rows into ``shards`` in uniform random order, with row counts at most one apart.

    Adds ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0, without gaps); they
    replace columns of those names. Rows fall into parts by a hash of their content.
    The driver draws the exact number of rows that each part sends to each shard (a small matrix, as parts hold
    about ``rows_per_part`` rows). Each part permutes its rows and deals them out by these counts, and
    each shard permutes what it got. The hash fixes both orders, so
    reruns and repeated tasks agree; rows equal in every column are interchangeable.

    Nulls are hashed like other values. With fewer rows than shards some shards stay empty.
    """
    spark = table.sparkSession
    hashed = [name for name, kind in table.dtypes if "map<" not in kind and "variant" not in kind]
    columns = [table[name] for name in hashed]
    part, key, places = (unused_name(table, name) for name in ("shard_part", "shard_key", "shard_places"))
    total = table.count()
    parts = max(least_parts, -(-total // rows_per_part))
    keyed = table.withColumn(key, F.xxhash64(F.lit(seed), *columns)).withColumn(part, F.pmod(F.col(key), F.lit(parts)).cast("int"))

    counts = {row[part]: row["count"] for row in keyed.groupBy(part).count().collect()}
    sizes = [counts.get(number, 0) for number in range(parts)]
    ends = [(number, np.cumsum(row).tolist()) for number, row in enumerate(communication_matrix(sizes, shards, seed))]
    matrix = saved(spark.createDataFrame(ends, f"`{part}` int, `{places}` array<long>"))

    place = F.row_number().over(Window.partitionBy(part).orderBy(key))
    dealt = keyed.join(F.broadcast(matrix), part).withColumn(places, F.struct(F.col(places).alias("ends"), place.alias("place")))
    dealt = dealt.withColumn("shard", F.expr(f"CAST(size(filter(`{places}`.ends, e -> e < `{places}`.place)) AS INT)"))
    # The second order comes from another hash; its leading bits make ranges that are numbered apart.
    dealt = dealt.withColumn(key, F.xxhash64(F.lit(seed + 1), key)).withColumn(part, F.shiftright(key, 64 - SLOT_RANGES.bit_length() + 1))

    in_range = dealt.groupBy("shard", part).count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy(part)) - F.col("count")
    starts = saved(in_range.select(F.col("shard").alias("of_shard"), F.col(part).alias("of_range"), before.alias(places)))
    slot = F.row_number().over(Window.partitionBy("shard", part).orderBy(key)) - 1
    return (
        dealt.drop(places)
        .withColumn("slot", slot.cast("long"))
        .join(F.broadcast(starts), (F.col("shard") == F.col("of_shard")) & (F.col(part) == F.col("of_range")))
        .withColumn("slot", F.col("slot") + F.col(places))
        .drop("of_shard", "of_range", part, key, places)
    )
