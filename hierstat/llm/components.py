"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierstat.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """One row ``node, root`` for each node of ``links(a, b)``; the root is the smallest node reachable.

    Two steps alternate until nothing changes: every node ties its larger neighbours, then its smaller ones, to the
    smallest node it knows. That needs few rounds for chains too and never more rows than there are links. Each round is
    checkpointed in the shared folder, so a lost executor costs one round at most.
    """
    work_dir(links.sparkSession)
    tied = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct().checkpoint()
    before = None
    while (now := _state(tied)) != before:
        before = now
        both = tied.unionByName(tied.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        tied = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        least = tied.groupBy("u").agg(F.min("v").alias("low"))
        moved = tied.join(least, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        tied = moved.unionByName(least.select("u", F.col("low").alias("v"))).distinct().checkpoint()
    roots = tied.select("v").distinct()
    return tied.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots.select(F.col("v").alias("node"), F.col("v").alias("root")))


def _state(tied: DataFrame) -> tuple:
    return tuple(tied.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
