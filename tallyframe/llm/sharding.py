"""Shuffled shards by a Feistel permutation of row numbers.

A permutation of the numbers 0 to n - 1 that anyone can compute for any row replaces a
stored shuffle: a row's place in it gives its shard and its slot there. The Feistel network
permutes a square of at least n numbers; a number that lands outside 0 to n - 1 walks on
along its cycle until it is inside.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.numbering import number_rows

ROUNDS = 4
#: Steps of a walk. At most 2 * sqrt(n) numbers lie outside, so for n up to 900 the walk always ends within
#: them, and for larger n it fails to end with a chance below (2 / sqrt(n)) ** 60, less than 1e-70.
WALK = 60


def _permuted(number: Column, side: int, seed: int) -> Column:
    """One pass of the network over the numbers below ``side * side``."""
    high, low = F.floor(number / F.lit(side)).cast("long"), F.pmod(number, F.lit(side))
    for turn in range(ROUNDS):
        high, low = low, F.pmod(high + F.pmod(F.xxhash64(low, F.lit(seed), F.lit(turn)), F.lit(side)), F.lit(side))
    return high * F.lit(side) + low


def permuted(number: Column, count: int, seed: int = 0) -> Column:
    """Place of a number from 0 to ``count - 1`` in a seeded permutation of all of them."""
    side = isqrt(max(count - 1, 0)) + 1
    inside = lambda x: x < F.lit(count)
    once = _permuted(number, side, seed)
    walk = F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), once, lambda x, _: F.when(inside(x), x).otherwise(_permuted(x, side, seed)))
    return F.when(inside(once), once).otherwise(walk)


def shard_rows(docs: DataFrame, shards: int, seed: int = 0, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Deals all rows into shards in a reproducible random order.

    Returns the id, ``size`` (UTF-8 bytes of the text plus 8 for the id; NULL: none), ``text_crc32``,
    ``shard`` from 0 and ``slot``, which counts from 0 within the shard. Row counts of shards
    differ by one at most. Rows are numbered by id, NULL first, then by checksum and size of the text,
    so the result depends on nothing else; rows equal in all three are interchangeable.
    """
    light = docs.select(
        docs[id].alias(id), (F.coalesce(F.octet_length(docs[text]), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(docs[text], F.lit(""))).alias("text_crc32"),
    )
    numbered, count = number_rows(light, [F.col(id), F.col("text_crc32"), F.col("size")])
    place = permuted(F.col("row"), count, seed)
    return numbered.withColumn("place", place).select(
        id, "size", "text_crc32", F.pmod("place", F.lit(shards)).cast("int").alias("shard"), F.floor(F.col("place") / shards).cast("long").alias("slot")
    )
