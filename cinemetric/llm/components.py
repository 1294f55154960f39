"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.llm.text import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: long), component the smallest node reached.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then does the same with the smaller
    ones. Each step is a grouped minimum and a join, so no group is gathered in
    one place, and the number of steps grows with the logarithm of the size.
    Each pair of steps is written to the shared checkpoint folder.
    """
    def star(both: DataFrame) -> DataFrame:
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        return both.join(least, "u")

    current = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        size = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_003)).first()
        if size == before or not size[0]:
            break
        before = size
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = star(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        joined = star(large)
        small = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            joined.select("u", F.col("m").alias("v"))
        )
        current = stored(small.where("u <> v").distinct(), "links")
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
