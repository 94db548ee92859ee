"""Conversations as paths of a prefix tree, known by hashes, and the tree cut into subtrees of bounded size.

A node stands for the first turns of a conversation up to some depth. Its key is an exclusive or over hashes of each turn
with its depth, 128 bits in all, so a window can carry it along a conversation and no turn needs the texts before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.tables import saved

NODE = ["depth", "key_a", "key_b"]
# Turns of one conversation that a task carries values along together.
BLOCK_TURNS = 4096


def _carry(rows: DataFrame, values: dict[str, Column], fold, merge) -> DataFrame:
    """Add running aggregates of ``values`` along each conversation, in blocks so that a long one takes many tasks."""
    inside = Window.partitionBy("conv", "block").orderBy("turn", "turn_a", "turn_b").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv", "block").agg(*[fold(value).alias(name) for name, value in values.items()])
    blocks = blocks.select("conv", "block", *[fold(name).over(before).alias(f"{name}_before") for name in values])
    # Only conversations of several blocks have rows here.
    later = blocks.where(F.col(f"{next(iter(values))}_before").isNotNull())
    carried = rows.withColumns({name: fold(value).over(inside) for name, value in values.items()}).join(later, ["conv", "block"], "left")
    merged = {name: merge(F.col(name), F.coalesce(f"{name}_before", F.lit(0))) for name in values}
    return carried.withColumns(merged).drop(*[f"{name}_before" for name in values])


def prefix_rows(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """One row per turn with the node that it ends, without its text.

    Returns ``conv`` (a struct of the id, so that a null id is a conversation like any other), ``turn``, the hash ``turn_a`` and
    ``turn_b`` of role and text, the text's ``bytes``, the node's ``depth`` (from 1), ``key_a`` and ``key_b``, and its parent's ``parent_a`` and
    ``parent_b`` (0 and 0 at depth 1). Turns are in the order of ``turn_col``, null first; turns of equal number are in the order of their hashes.
    Null roles and texts count as empty. Repeated rows are turns of their own.
    """
    role, text = F.coalesce(turns[role_col], F.lit("")), F.coalesce(turns[text_col], F.lit(""))
    turn = turns[turn_col].cast("long")
    rows = turns.select(
        F.struct(turns[id_col].alias("id")).alias("conv"),
        turn.alias("turn"),
        F.xxhash64(role, text).alias("turn_a"),
        F.xxhash64(F.lit(1), role, text).alias("turn_b"),
        F.octet_length(text).cast("long").alias("bytes"),
        F.coalesce(F.floor(turn / BLOCK_TURNS), F.lit(-(2**62))).alias("block"),
    )
    rows = _carry(rows, {"depth": F.lit(1)}, F.sum, lambda a, b: a + b)
    own_a, own_b = F.xxhash64("depth", "turn_a"), F.xxhash64("depth", "turn_b")
    rows = _carry(rows, {"key_a": own_a, "key_b": own_b}, F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    return rows.withColumns({"parent_a": F.col("key_a").bitwiseXOR(own_a), "parent_b": F.col("key_b").bitwiseXOR(own_b)}).drop("block")


def cut_into_subtrees(rows: DataFrame, most_turns: int) -> tuple[DataFrame, DataFrame]:
    """Cut the prefix tree into subtrees through which at most ``most_turns`` turns of all conversations run.

    ``rows`` comes from ``prefix_rows``. Nodes with more turns at and below them are *shared*; they make the top of the tree.
    Returns one row per conversation (``conv``, ``turns`` and ``shared``, how many of its nodes are shared) and, for those that reach
    beyond them, the root of the subtree they end in (``conv``, ``root_depth``, ``root_a``, ``root_b``).
    However many conversations begin alike, no subtree is larger than the bound.
    """
    lengths = rows.groupBy("conv").agg(F.max("depth").alias("turns"))
    below = rows.join(lengths, "conv").groupBy(*NODE).agg(F.sum(F.col("turns") - F.col("depth") + 1).alias("below"))
    large = saved(below.where(F.col("below") > most_turns).select(*NODE))
    shared = rows.join(large, NODE, "left_semi").groupBy("conv").agg(F.max("depth").alias("shared"))
    lengths = saved(lengths.join(shared, "conv", "left").withColumn("shared", F.coalesce("shared", F.lit(0))))
    roots = rows.join(lengths, "conv").where(F.col("depth") == F.col("shared") + 1)
    return lengths, saved(roots.select("conv", *[F.col(name).alias(name.replace("key", "root").replace("depth", "root_depth")) for name in NODE]))
