"""Gapless global row numbers without sorting everything in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.checkpoints import checkpointed


def number_rows(df: DataFrame, order: list[Column], into: str = "row") -> tuple[DataFrame, int]:
    """``df`` with its row numbers from 0 in the given order, and the number of rows.

    Rows are range-partitioned and sorted within partitions; a partition's rows then
    start at the number of rows in earlier ones. The sorted rows are checkpointed, so that
    the counts and the rows come from the same partitioning. Only one count for each partition
    is joined back. Equal rows are numbered in any order.
    """
    placed = checkpointed(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__at", F.monotonically_increasing_id())
    )
    # The id holds the partition above bit 33 and the place within it below.
    part = F.shiftright("__at", 33)
    counts = placed.groupBy(part.alias("__part")).agg(F.count("*").alias("n")).orderBy("__part").collect()
    starts, total = {}, 0
    for row in counts:
        starts[row[0]] = total
        total += row[1]
    first = df.sparkSession.createDataFrame(list(starts.items()) or [(0, 0)], "__part long, __first long")
    numbered = placed.withColumn("__part", part).join(F.broadcast(first), "__part")
    return numbered.withColumn(into, F.col("__first") + F.col("__at").bitwiseAND((1 << 33) - 1)).drop("__part", "__first", "__at"), total
