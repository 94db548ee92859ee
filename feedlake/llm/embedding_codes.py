"""Near-duplicate embeddings by learnt binary codes and multi-index Hamming tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.components import connected_components
from feedlake.llm.tables import saved
from feedlake.session import ship_package

CODE_BITS = 64
TABLE_WIDTHS = (4, 8, 12, 16, 20, 24, 28, 32)
# Moving a row to a bucket costs about as much as comparing this many pairs of codes there.
MOVE_COST = 100


def learn_rotation(vectors: np.ndarray, rounds: int = 50, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Iterative quantisation: a centre and a projection whose signs are balanced 64-bit codes.

    The vectors are turned to their principal axes; each round then takes the signs as
    codes and finds the rotation that brings the vectors closest to them. Vectors of fewer than 64
    dimensions get several rotations side by side, each from a random start.
    """
    rng = np.random.default_rng(seed)
    # Drawn towards zero for small samples: two vectors would otherwise lie opposite each other about their mean.
    centre = vectors.sum(axis=0) / (len(vectors) + 100)
    centred = vectors - centre
    dimensions = vectors.shape[1]
    axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :CODE_BITS]
    projected = centred @ axes
    turns = []
    for _ in range(math.ceil(CODE_BITS / dimensions)):
        turn = np.linalg.qr(rng.standard_normal((projected.shape[1],) * 2))[0]
        for _ in range(rounds):
            codes = np.where(projected @ turn >= 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(codes.T @ projected)
            turn = right.T @ left.T
        turns.append(axes @ turn)
    return centre, np.column_stack(turns)[:, :CODE_BITS]


def binary_codes(vectors: Column, centre: np.ndarray, projection: np.ndarray) -> Column:
    """The 64 signs of each projected vector as a long; other lengths are cut or filled with zeros."""
    dimensions = len(centre)

    @F.pandas_udf("long")
    def of_batch(batch: pd.Series) -> pd.Series:
        block = np.zeros((len(batch), dimensions))
        for row, vector in zip(block, batch):
            row[: len(vector)] = vector[:dimensions]
        signs = (block - centre) @ projection >= 0
        return pd.Series(np.packbits(signs, axis=1).view(">i8").ravel().astype("int64"))

    return of_batch(vectors)


def unit_vector(vector: np.ndarray | None) -> np.ndarray | None:
    """The vector scaled to length 1 in double precision; None where cosine has no meaning."""
    values = np.asarray([] if vector is None else vector, dtype=float)
    largest = np.abs(values).max(initial=0.0)
    # Also false for a vector that holds a number which isn't one.
    if not 0 < largest < np.inf:
        return None
    values = values / largest
    return values / np.linalg.norm(values)


def _dot_products(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([float(x @ y) for x, y in zip(left, right)], dtype=float)


def _unit_vectors(batch: pd.Series) -> pd.Series:
    return pd.Series([unit_vector(vector) for vector in batch], dtype=object)


def bits_that_differ(sample: np.ndarray, centre: np.ndarray, projection: np.ndarray, threshold: float, pairs: int = 5000, seed: int = 7) -> np.ndarray:
    """Which code bits differ in pairs of cosine ``threshold``: one row per pair.

    Each pair is a sampled vector and the same one turned about the centre, towards the difference of two others, until it has
    the distance of unit vectors of that cosine. The nearer the vectors lie to their centre, the wider this turn.
    """
    rng = np.random.default_rng(seed)
    own, one, other = (sample[rng.integers(len(sample), size=pairs)] - centre for _ in range(3))
    size = np.linalg.norm(own, axis=1, keepdims=True)
    own, away, size = (part[size[:, 0] > 1e-9] for part in (own, one - other, size))
    away = away - (away * own).sum(axis=1, keepdims=True) * own / size**2
    length = np.linalg.norm(away, axis=1, keepdims=True)
    own, away, size = (part[length[:, 0] > 1e-9] for part in (own, away / np.maximum(length, 1e-9), size))
    cosine = np.maximum(0.0, 1 - (1 - threshold) / size**2)
    turned = cosine * own + np.sqrt(1 - cosine**2) * size * away
    return (own @ projection >= 0) != (turned @ projection >= 0)


def choose_tables(differ: np.ndarray, apart: np.ndarray, rows: int, recall: float = 0.95, seed: int = 7) -> tuple[list[list[int]], int]:
    """The code bits of each Hamming table, and the most bits in which a pair may differ.

    ``differ`` has the differing bits of pairs to be found, ``apart`` those of any pairs. For each table width, tables are added until
    ``recall`` of the former meet; the width that costs least for ``rows`` vectors is taken. Wide tables keep the buckets of a
    large table of vectors small; narrow ones find pairs whose codes differ much, as with a large common part.
    """
    if not len(differ):
        return [list(range(CODE_BITS // 4))], CODE_BITS
    most_bits = math.ceil(np.quantile(differ.sum(axis=1), 0.999))
    near = differ.sum(axis=1) <= most_bits
    best, least = [], math.inf
    for width in TABLE_WIDTHS:
        rng = np.random.default_rng(seed)
        tables, met, cost = [], np.zeros(len(differ), dtype=bool), 0.0
        chance = (1 + width + math.comb(width, 2)) / 2**width
        while (met & near).mean() < recall and cost < least:
            # Tables share out the code before any bit is used again.
            start = len(tables) % (CODE_BITS // width) * width
            order = rng.permutation(CODE_BITS) if start == 0 else order
            tables.append(sorted(order[start : start + width].tolist()))
            met |= differ[:, tables[-1]].sum(axis=1) <= 2
            meeting = max(chance, (apart[:, tables[-1]].sum(axis=1) <= 2).mean())
            cost += MOVE_COST * rows * (width + 1) + meeting * rows**2 / 2
        if cost < least:
            best, least = tables, cost
    return best, most_bits


def _candidate_pairs(classes: DataFrame, tables: list[list[int]], most_bits: int) -> DataFrame:
    """Pairs whose codes agree in all but two bits of some table, and in enough bits overall.

    Every code enters its own bucket and those one bit away, in each table; codes two
    bits apart then meet half-way.
    """
    # Bit 0 is the sign of the first projection, the highest bit of the long.
    flips = [[0, *(1 << (CODE_BITS - 1 - bit) for bit in bits)] for bits in tables]
    signed = lambda value: f"CAST({value - (1 << CODE_BITS) if value >> (CODE_BITS - 1) else value} AS BIGINT)"
    table_list = ", ".join(f"named_struct('mask', {signed(sum(own))}, 'flips', array({', '.join(map(signed, own))}))" for own in flips)
    keys = f"flatten(transform(array({table_list}), (t, i) -> transform(t.flips, flip -> hash(i, (code & t.mask) ^ flip))))"
    buckets = classes.select("class", "code", "dimensions", F.explode(F.expr(keys)).alias("bucket"))
    left = buckets.select("bucket", "dimensions", F.col("class").alias("a"), F.col("code").alias("code_a"))
    right = buckets.select("bucket", "dimensions", F.col("class").alias("b"), F.col("code").alias("code_b"))
    near = F.expr(f"a < b AND bit_count(code_a ^ code_b) <= {most_bits}")
    same = (left["bucket"] == right["bucket"]) & (left["dimensions"] == right["dimensions"])
    # The optimizer takes the buckets for as small as the codes; a broadcast would gather them all on the driver.
    return left.join(right.hint("merge"), same & near).select("a", "b").distinct()


def near_duplicate_vectors(vectors: DataFrame, id_col: str, vector_col: str, threshold: float = 0.9, sample_rows: int = 20_000) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and group them by their links.

    Returns one row per input row: its id, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id that links lead to, its own included) and ``kept`` (true for the row
    that stands for its group). Other input columns are not read.

    The codes are learnt from at most about ``sample_rows`` distinct vectors, drawn by hash; all vectors are
    indexed. Codes only propose pairs: each is verified with the original vectors, so no
    false link arises, and pairs near the threshold are found with a
    probability of over 0.95. Vectors of equal direction form one class and are never paired with each
    other; their links are counted.

    Null, zero and empty vectors, and those that hold null or non-finite numbers, link with
    nothing, nor do rows without an id. Vectors of different lengths don't link. Repeated
    rows count as vectors of their own. An empty table gives no rows.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(vectors[id_col].alias("id"), F.pandas_udf(_unit_vectors, "array<double>")(vectors[vector_col]).alias("unit"))
    rows = saved(rows.withColumn("unit", F.when(F.col("id").isNotNull(), F.col("unit"))))
    rows = rows.withColumn("hash", F.xxhash64("unit")).withColumn("check", F.xxhash64(F.lit(1), "unit"))
    usable = rows.where("unit IS NOT NULL")
    classes = saved(usable.groupBy("hash", "check").agg(F.min("id").alias("class"), F.count("*").alias("copies"), F.first("unit").alias("unit")))

    total = classes.count()
    drawn = classes.where(F.pmod("hash", F.lit(max(1, total))) < sample_rows).select("unit", F.size("unit").alias("n"))
    units = drawn.collect()
    longest = max((row["n"] for row in units), default=1)
    sample = np.zeros((max(1, len(units)), longest))
    for row, drawn_unit in zip(sample, units):
        row[: drawn_unit["n"]] = drawn_unit["unit"]
    centre, projection = learn_rotation(sample)
    coded = saved(classes.select("class", F.size("unit").alias("dimensions"), binary_codes(F.col("unit"), centre, projection).alias("code")))

    # A large common part widens the angle between centred vectors, so the tables are chosen by measured pairs.
    differ = bits_that_differ(sample, centre, projection, threshold)
    signs = (sample - centre) @ projection >= 0
    one, other = np.random.default_rng(7).integers(len(sample), size=(2, 5000))
    tables, most_bits = choose_tables(differ, signs[one] != signs[other], total)
    cosine = F.pandas_udf(_dot_products, "double")
    links = saved(
        _candidate_pairs(coded, tables, most_bits)
        .join(classes.select(F.col("class").alias("a"), F.col("unit").alias("unit_a"), F.col("copies").alias("copies_a")), "a")
        .join(classes.select(F.col("class").alias("b"), F.col("unit").alias("unit_b"), F.col("copies").alias("copies_b")), "b")
        .where(cosine("unit_a", "unit_b") >= threshold)
        .select("a", "b", "copies_a", "copies_b")
    )
    linked = (
        links.select(F.col("a").alias("class"), F.col("copies_b").alias("others"))
        .union(links.select("b", "copies_a"))
        .groupBy("class")
        .agg(F.sum("others").alias("others"))
    )
    groups = connected_components(links).withColumnRenamed("node", "class")
    labelled = (
        classes.select("hash", "check", "class", "copies")
        .join(linked, "class", "left")
        .join(groups, "class", "left")
        .select("hash", "check", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "class").alias("component_id"))
    )
    own = usable.select("id", "hash", "check").join(labelled, ["hash", "check"]).select("id", "n_links", "component_id")
    alone = rows.where("unit IS NULL").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return own.union(alone).select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
