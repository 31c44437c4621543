"""Groups of rows that are connected by links, found with joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_groups(links: DataFrame) -> DataFrame:
    """``id`` and ``group`` (the smallest id connected to it) for each id in ``links`` of two columns ``a`` and ``b``.

    In each round every id ties itself and its neighbours to the smallest of them, until nothing changes. That takes
    about as many rounds as the logarithm of the longest chain. Rounds are checkpointed, so a lost executor costs one.
    """
    links = links.where("a <> b").select("a", "b").distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("group")).union(
                links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        tied = both.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
        links = tied.where("a <> b").distinct().checkpoint()
