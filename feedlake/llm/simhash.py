"""Near-duplicate documents by SimHash fingerprints and a grid over their bit counts."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.components import connected_components
from feedlake.llm.tables import saved
from feedlake.session import ship_package

HASH_SEED = 42
# Shingle hashes whose bits are counted at once; bounds memory for very long texts.
HASHES_AT_ONCE = 1 << 18
# The low bit of each of the 32 two-bit segments of a fingerprint.
LOW_BITS = 0x5555555555555555


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a UTF-8 text, as a signed integer."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    width = min(shingle_words, len(words))
    ends = list(itertools.accumulate((len(word) + 1 for word in words)))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    hashes = (digest(joined[start : end - 1], HASH_SEED) for start, end in zip(starts, ends[width - 1 :]))
    ones = np.zeros(64, dtype=np.int64)
    while (part := np.fromiter(itertools.islice(hashes, HASHES_AT_ONCE), dtype=">u8")).size:
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    majority = ones * 2 > len(words) - width + 1
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def fingerprints(texts: Column, shingle_words: int) -> Column:
    """SimHash of a text column; a null text counts as empty and gives zero."""

    @F.pandas_udf("long")
    def of_batch(batch: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(text, shingle_words) for text in batch], dtype="int64")

    return of_batch(F.encode(texts, "utf-8"))


def _sorted_segments(fingerprint: str) -> str:
    """SQL for the bit counts of all two-bit segments, written in place as 00, 01 or 11.

    In this form the Manhattan distance of two count vectors is the number of
    bits in which they differ.
    """
    above = f"(shiftrightunsigned({fingerprint}, 1) & {LOW_BITS}L)"
    below = f"({fingerprint} & {LOW_BITS}L)"
    return f"(({above} | {below}) | shiftleft({above} & {below}, 1))"


def _grid_links(points: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of fingerprints at most ``max_bits`` apart that no dense group joins yet.

    Bit counts per segment can't differ by more than the bits do, so two linked
    fingerprints lie within ``max_bits`` in the grid of count vectors, and within
    ``reach`` of it in one of the grid's two halves. Each point enters its own cell and
    all cells ``steps`` away in both halves; two points within reach then
    share a cell between them. The full distance is verified last.
    """
    reach = max_bits // 2
    steps = (reach + 1) // 2
    half = "CASE WHEN side = 0 THEN counts & 4294967295L ELSE shiftrightunsigned(counts, 32) END"
    cells = points.withColumn("counts", F.expr(_sorted_segments("fingerprint"))).select(
        "fingerprint", "counts", "dense", F.explode(F.array(F.lit(0), F.lit(1))).alias("side")
    )
    around = f"array({half})"
    for _ in range(steps):
        # A flipped bit moves one count by one, unless it leaves a high bit without its low one.
        moved = f"flatten(transform({around}, c -> transform(sequence(0, 31), i -> c ^ shiftleft(1L, i))))"
        valid = f"filter({moved}, c -> (shiftrightunsigned(c, 1) & ~c & {LOW_BITS}L) = 0)"
        around = f"array_distinct(concat({around}, {valid}))"
    cells = cells.select(
        "fingerprint", "counts", "dense", F.explode(F.expr(f"transform({around}, c -> c | shiftleft(CAST(side AS BIGINT), 32))")).alias("cell")
    )
    left = cells.select("cell", F.col("fingerprint").alias("a"), F.col("counts").alias("counts_a"), F.col("dense").alias("dense_a"))
    right = cells.select("cell", F.col("fingerprint").alias("b"), F.col("counts").alias("counts_b"), F.col("dense").alias("dense_b"))
    near = F.expr(f"a < b AND dense_a <> dense_b AND bit_count(counts_a ^ counts_b) <= {max_bits} AND bit_count(a ^ b) <= {max_bits}")
    # The optimizer takes the cells for as small as the points; a broadcast would gather them all on the driver.
    return left.join(right.hint("merge"), (left["cell"] == right["cell"]) & near).select("a", "b")


def _dense_links(points: DataFrame, max_bits: int) -> DataFrame:
    """Links inside groups that agree in all but one run of ``max_bits`` bits.

    Members of such a group are linked by construction, so a link from each to
    the smallest joins the group without listing its pairs.
    """
    masks = [((1 << min(max_bits, 64 - start)) - 1) << start for start in range(0, 64, max_bits)]
    signed = [mask - (1 << 64) if mask >= 1 << 63 else mask for mask in masks]
    rest = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(~mask)) for mask in signed])
    grouped = points.select("fingerprint", F.posexplode(rest).alias("run", "rest"))
    leaders = grouped.groupBy("run", "rest").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("last")).where("a <> last")
    return grouped.join(leaders.hint("merge"), ["run", "rest"]).select("a", F.col("fingerprint").alias("b"))


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``max_bits`` bits.

    Words are runs without ASCII white space, with A-Z lower-cased; shingles of
    ``shingle_words`` words vote on each bit. Returns one row per input row with
    the document's id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    id that links lead to. Other input columns are not read.

    Null and blank texts have fingerprint zero and link with each other. Rows
    without an id belong to groups, but never name them: a group without any id has a
    null component. Repeated rows are all returned. An empty table gives no rows.
    """
    if not 1 <= max_bits <= 8:
        raise ValueError("max_bits must be from 1 to 8")
    ship_package(docs.sparkSession)
    prints = saved(docs.select(docs[id_col].alias("id"), fingerprints(docs[text_col], shingle_words).alias("fingerprint")))
    points = saved(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")))

    dense_links = saved(_dense_links(points, max_bits))
    dense = connected_components(dense_links).withColumnRenamed("node", "fingerprint")
    placed = saved(points.join(dense, "fingerprint", "left").select("fingerprint", F.coalesce("component", "fingerprint").alias("dense")))
    groups = connected_components(dense_links.union(_grid_links(placed, max_bits)))

    labelled = points.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    named = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = labelled.join(named, "component").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
