"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffwake.llm.storage import saved


def connected(edges: DataFrame) -> DataFrame:
    """The lowest node (``root``) that each node of ``edges`` (a, b) is connected with.

    Alternates two steps that hang nodes under their lowest neighbour, until
    every component is a star. The number of rounds grows with the logarithm of
    the graph's diameter, and no step makes more rows than there are edges. Each
    round is a written table. Roots themselves are not in the result.
    """
    stars = saved(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        higher = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = higher.groupBy("a").agg(F.min("b").alias("low"))
        joined = higher.join(lowest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        stars = saved(joined.distinct(), "edges")
        before, state = state, stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
