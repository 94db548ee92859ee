"""Intermediate tables that outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.session import fresh_dir


def saved(frame: DataFrame) -> DataFrame:
    """Write a frame once to the shared folder and go on from the written copy.

    Later steps neither repeat the work nor depend on any executor's disk.
    """
    spark = frame.sparkSession
    path = fresh_dir(spark, "corpus")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def unused_name(frame: DataFrame, base: str) -> str:
    """A column name like ``base`` that the frame does not have in any letter case."""
    taken = {name.lower() for name in frame.columns}
    while base.lower() in taken:
        base += "_"
    return base


def mark_possible(rows: DataFrame, key: str, wanted: DataFrame, into: str, bits: int = 26) -> DataFrame:
    """Tell rows whose ``key``, a 64-bit hash, may be in the column of that name of ``wanted`` from those that surely aren't.

    The hashes become a bitmap of ``2 ** bits`` bits, which is sent to the tasks as at most ``2 ** (bits - 6)`` words. So rows
    are told apart before any shuffle, whatever the size of both tables; the fuller the bitmap, the more are possible. A null key is not.
    """
    word, mask = unused_name(rows, "bitmap_word"), unused_name(rows, "bitmap_mask")
    place = F.shiftrightunsigned(F.col(key), 64 - bits)
    bit = F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(`{key}`, {64 - bits}) & 63 AS INT))")
    bitmap = wanted.groupBy(F.shiftright(place, 6).alias(word)).agg(F.bit_or(bit).alias(mask))
    near = rows.join(F.broadcast(bitmap), F.shiftright(place, 6) == F.col(word), "left")
    return near.withColumn(into, F.coalesce(F.col(mask).bitwiseAND(bit) != 0, F.lit(False))).drop(word, mask)


def possibly_among(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows that ``mark_possible`` finds possible: all whose ``key`` is in ``wanted``, and a few others."""
    flag = unused_name(rows, "possible")
    return mark_possible(rows, key, wanted, flag).where(F.col(flag)).drop(flag)
