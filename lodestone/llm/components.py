"""Connected components of a link table, by alternating star steps.

Each step is an aggregate and a join over the links, written to the shared folder. A vertex with
many links is no bottleneck: minimums combine before the shuffle, and both sides of each join are
read from written tables, so that adaptive execution can split a large key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.llm.tables import stored


def _state(links: DataFrame) -> tuple:
    """Count and checksum of the links: equal before and after a step if nothing changed."""
    row = links.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("sum")).first()
    return row["n"], row["sum"]


def _large_star(links: DataFrame) -> DataFrame:
    """Links every larger neighbour of a vertex to the smallest vertex around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "star-centres")
    return both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Links a vertex and its smaller neighbours to the smallest of them. `a` is above `b`."""
    least = stored(links.groupBy("a").agg(F.min("b").alias("low")), "star-centres")
    moved = links.join(least, "a").where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(least.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """`links` has two columns a and b of one ordered type; returns (a, b) with b the smallest
    vertex of a's component, for every linked vertex that isn't itself the smallest."""
    links = stored(
        links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = _state(links)
    while before[0]:
        links = stored(_small_star(stored(_large_star(links), "links")), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    return links
