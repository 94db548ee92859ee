"""How filters on the same documents act together: what each removes in every order, and what it alone finds."""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.tables import possibly_among, saved

STEPS = "array<struct<filter_order: string, step: int, own: int, earlier: int, shares: array<int>>>"


def repeats_of_earlier(texts: DataFrame) -> DataFrame:
    """Rows of ``texts`` (``id``, ``hash`` and ``text``) whose exact text a row with a smaller ``id`` has too.

    Only rows whose hash occurs under several ids are shuffled with their texts. Each is compared with one row per
    different text, so a text that a third of all rows share gives no pairs of rows.
    """
    spread = texts.groupBy("hash").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    alike = possibly_among(texts, "hash", saved(spread.select("hash")))
    first = saved(alike.groupBy(F.col("hash").alias("first_hash"), F.col("text").alias("first_text")).agg(F.min("id").alias("first_id")))
    smaller = (F.col("hash") == F.col("first_hash")) & (F.col("text") == F.col("first_text")) & (F.col("first_id") < F.col("id"))
    return alike.join(first, smaller, "left_semi")


def failure_combinations(
    docs: DataFrame, id_col: str, text_col: str, part_col: str, failures: dict[str, Column], labels: DataFrame, marks: dict[str, Column]
) -> DataFrame:
    """Number of documents in each part by the exact combination of filters that they fail.

    ``failures`` has a condition on ``docs`` for each filter; one more filter fails documents whose text one with a smaller id
    has. ``marks`` has conditions on ``labels``, whose first column is the document's id.
    Returns ``part``, ``failed`` (a bit for each filter in that order, repeats last), a boolean for each mark, and ``documents``.

    Null texts and parts count as empty, null conditions as passed. A document without an id is never a repeat nor repeated and has no marks. Rows
    that share an id count each; of several labels for one id, any that meets a mark counts.
    """
    own = sum((F.when(condition, 1 << bit).otherwise(0) for bit, condition in enumerate(failures.values())), F.lit(0))
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(
        docs[id_col].alias("id"), F.xxhash64(text).alias("hash"), F.coalesce(docs[part_col], F.lit("")).alias("part"), own.cast("int").alias("own"), text.alias("text")
    )
    key = ["id", "hash", "part", "own"]
    found = repeats_of_earlier(rows).select(*key, F.lit(1 << len(failures)).alias("again"), F.lit(0).alias("n"))
    each = rows.select(*key, F.lit(0).alias("again"), F.lit(1).alias("n")).unionByName(found).groupBy(*key).agg(F.max("again").alias("again"), F.sum("n").alias("n"))
    marked = labels.groupBy(F.col(labels.columns[0]).alias("id")).agg(F.count("*").alias("labels"), *[F.max(condition).alias(name) for name, condition in marks.items()])
    flags = [F.coalesce(name, F.lit(False)).alias(name) for name in marks]
    combined = each.join(marked, "id", "left").groupBy("part", F.col("own").bitwiseOR(F.col("again")).alias("failed"), *flags)
    return saved(combined.agg(F.sum("n").alias("documents")))


def order_steps(names: Iterable[str]) -> Column:
    """One row for each step of each order of the filters: its bit, the bits before it and its Shapley shares.

    ``shares[n]`` is the number of orders in which a filter comes before the others of any ``n`` filters that hold it.
    """
    names = list(names)
    bits = {name: 1 << place for place, name in enumerate(names)}
    orders = list(itertools.permutations(names))
    shares = [0] + [len(orders) // n for n in range(1, len(names) + 1)]
    steps = [
        {"filter_order": "".join(order), "step": at + 1, "own": bits[name], "earlier": sum(bits[x] for x in order[:at]), "shares": shares}
        for order in orders
        for at, name in enumerate(order)
    ]
    return F.inline(F.from_json(F.lit(json.dumps(steps)), STEPS))


def order_effects(combinations: DataFrame, names: Iterable[str], marks: Iterable[str]) -> DataFrame:
    """What each filter does at each step of every order, per part, from the counts of ``failure_combinations``.

    ``kept`` documents remain after the step, and ``removed`` ones go in it. ``redundant`` ones fail the filter but had gone before,
    ``unique_fails`` fail no other filter, and ``<mark>_lost`` are the removed ones with that mark. ``shapley`` sums what the
    filter removes over all orders. The work depends on the number of combinations, not of documents. There is a row for every step, and no part without documents.
    """
    steps = combinations.select("*", order_steps(names))
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    gone = F.col("failed").bitwiseAND(F.col("earlier")) != 0
    share = F.element_at("shares", F.bit_count("failed") + 1)
    counted = {
        "kept": ~fails & ~gone,
        "removed": fails & ~gone,
        "redundant": fails & gone,
        "unique_fails": F.col("failed") == F.col("own"),
        **{f"{mark}_lost": fails & ~gone & F.col(mark) for mark in marks},
    }
    sums = [F.sum(F.when(condition, F.col("documents")).otherwise(0)).alias(name) for name, condition in counted.items()]
    return steps.groupBy("part", "filter_order", "step").agg(*sums, F.sum(F.when(fails, F.col("documents") * share).otherwise(0)).alias("shapley"))
