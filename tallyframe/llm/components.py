"""Connected components of a link table, as repeated joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.checkpoints import checkpointed, in_few_parts


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is connected with, for all ids in links (a, b).

    In each pass every node hands the smallest of its neighbours and itself to the
    others (large and small stars), which keeps the number of links and about halves the
    longest path; it ends when all links lead straight to the smallest id.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = checkpointed(links.distinct())
    rows, before = links.count(), None
    few = lambda df: in_few_parts(df, 2 * rows)
    links = few(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = few(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        down = large.groupBy("a").agg(F.min("b").alias("least"))
        small = few(large.join(down, "a"))
        links = small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(down.select("a", F.col("least").alias("b")))
        links = checkpointed(few(links.distinct()))
        now = links.agg(F.count("*"), F.sum("a"), F.sum("b"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now
