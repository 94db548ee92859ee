"""Connected components of a link table by randomised contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two long columns, ``a`` and ``b``; nulls and self-links are
    ignored. Returns ``node`` and ``component``, one row per node that has a link.

    Each pass gives every node a pseudo-random priority, merges it into the
    neighbour (or itself) of least priority and keeps only links between merged
    nodes. The random order shrinks long chains and large stars alike by a
    constant factor, so the number of passes grows with the logarithm of the
    size, and no group is ever gathered in one task.
    """
    edges = saved(links.select("a", "b").where("a <> b").distinct())
    merges: list[DataFrame] = []
    while not edges.isEmpty():
        seed = F.lit(len(merges))
        ends = edges.union(edges.select("b", "a")).withColumn("priority", F.xxhash64("b", seed))
        nearest = ends.groupBy(F.col("a").alias("node")).agg(
            F.min("priority").alias("least"), F.min_by("b", "priority").alias("neighbour")
        )
        own = F.xxhash64("node", seed)
        merged = saved(nearest.select("node", F.when(own < F.col("least"), F.col("node")).otherwise(F.col("neighbour")).alias("into")))
        merges.append(merged)
        edges = saved(
            edges.join(merged.select(F.col("node").alias("a"), F.col("into").alias("into_a")), "a")
            .join(merged.select(F.col("node").alias("b"), F.col("into").alias("into_b")), "b")
            .where("into_a <> into_b")
            .select(F.least("into_a", "into_b").alias("a"), F.greatest("into_a", "into_b").alias("b"))
            .distinct()
        )
    if not merges:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))

    rooted = merges.pop().withColumnRenamed("into", "root")
    while merges:
        later = rooted.withColumnRenamed("node", "into")
        rooted = merges.pop().join(later, "into", "left").select("node", F.coalesce("root", "into").alias("root"))
    rooted = saved(rooted)
    smallest = rooted.groupBy("root").agg(F.min("node").alias("component"))
    return rooted.join(smallest, "root").select("node", "component")
