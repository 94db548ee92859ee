"""Ordered scans over a source's run history.

Two building blocks:

* ``carry_last`` gives each row the last value set by an earlier row of the
  same key, as a two-level scan: rows are numbered inside time buckets in
  parallel, and only one summary per bucket goes through the sequential
  pass. A source holding a third of all runs is therefore split into many
  tasks.
* ``ordered_fold`` runs a Python fold over rows sorted by key and order with
  O(1) state per key. Rows stream through in Arrow batches, so memory does
  not grow with the history; it is used only for recurrences that have no
  closed form (the cursor sweep and stale-state detection).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def carry_last(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: Column,
    out: str,
    bucket: Column,
    inclusive: bool = False,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` of earlier rows with the same keys.

    ``value`` is null on rows that do not set the carried value; wrap it in a
    struct when a setting row may carry a null. ``bucket`` must not decrease
    along ``order`` (for example the day of the order timestamp).
    """
    upper = 0 if inclusive else -1
    df = df.withColumn("_v", value).withColumn("_bucket", bucket)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
    df = df.withColumn("_in", F.last("_v", ignorenulls=True).over(inside))
    per_bucket = df.groupBy(*keys, "_bucket").agg(
        F.max_by("_v", F.when(F.col("_v").isNotNull(), F.struct(*order))).alias("_bucket_last")
    )
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(
        *keys, "_bucket", F.last("_bucket_last", ignorenulls=True).over(before).alias("_carry")
    )
    return (
        df.join(per_bucket, keys + ["_bucket"], "left")
        .withColumn(out, F.coalesce("_in", "_carry"))
        .drop("_v", "_bucket", "_in", "_carry")
    )


def ordered_fold(
    df: DataFrame,
    key: list[str],
    order: list[str],
    fold: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Stream rows sorted by ``key`` then ``order`` through ``fold``.

    ``fold`` receives named tuples in that order (all keys of one task in
    sequence) and yields output tuples matching ``schema``.
    """
    columns = df.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from batch[columns].itertuples(index=False, name="Row")

        out: list[tuple] = []
        names = [f.strip().split(" ")[0] for f in schema.split(",")]
        for item in fold(rows()):
            out.append(item)
            if len(out) >= 2048:
                yield pd.DataFrame(out, columns=names)
                out = []
        if out:
            yield pd.DataFrame(out, columns=names)

    sorted_rows = df.repartition(*key).sortWithinPartitions(*key, *order)
    return sorted_rows.mapInPandas(run, schema)


def none_if_nan(value):
    """pandas turns missing numbers into NaN; give them back as None."""
    if value is None:
        return None
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        return value
    return value
