"""Per-group percentiles: exact by a rank rule, or approximate from a sketch."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The three reported points and their labels, in precedence order.
DEFAULT_POINTS = (
    (0.5, "Median"),
    (0.8, "80th Percentile"),
    (0.95, "95th Percentile"),
)



def _join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL matching NULL, so a NULL group keeps its rows."""
    renamed = [f"_key{i}" for i in range(len(keys))]
    other = right.select(
        *[F.col(k).alias(r) for k, r in zip(keys, renamed)], *[c for c in right.columns if c not in keys]
    )
    on = [left[k].eqNullSafe(other[r]) for k, r in zip(keys, renamed)]
    joined = left.join(other, on, how)
    return joined if how in ("left_anti", "left_semi") else joined.drop(*renamed)


def _rank_of(n, p: float):
    """``round(n * p)`` with halves rounded up, in exact integer arithmetic."""
    frac = Fraction(str(p))
    return F.call_function("div", n * (2 * frac.numerator) + frac.denominator, F.lit(2 * frac.denominator))


def _targets(sizes: DataFrame, by: list[str], points) -> DataFrame:
    """One row per (group, point) whose rank no earlier point already took: ``metric, _r``."""
    ranks = [_rank_of(F.col("_n"), p) for p, _ in points]
    entries = []
    for i, (_, label) in enumerate(points):
        first_with_rank = F.lit(True)
        for j in range(i):
            first_with_rank = first_with_rank & (ranks[j] != ranks[i])
        entries.append(F.when(first_with_rank, F.struct(F.lit(label).alias("metric"), ranks[i].alias("_r"))))
    return sizes.select(*by, F.explode(F.array(*entries)).alias("_t")).where(F.col("_t").isNotNull()).select(*by, "_t.*")


def _holding(counts: DataFrame, targets: DataFrame, by: list[str], order: str) -> DataFrame:
    """The row of ``counts`` that holds rank ``_r`` of each (group, point), with ``_r`` counted from that row's start.

    ``counts`` has a row count ``_cnt`` for each value of ``order``; a running sum walks them in that order.
    """
    run = Window.partitionBy(*by, "metric").orderBy(order)
    walked = _join(counts, targets, by).withColumn("_upto", F.sum("_cnt").over(run))
    left = F.col("_r") - (F.col("_upto") - F.col("_cnt"))
    return walked.withColumn("_r", left).where((F.col("_r") > 0) & (F.col("_r") <= F.col("_cnt"))).drop("_upto", "_cnt")


def rank_percentiles(
    df: DataFrame, by: Sequence[str], value: str, points: Sequence[tuple[float, str]] = DEFAULT_POINTS
) -> DataFrame:
    """The value at rank ``round(n * p)`` (halves up) of each group's ascending whole numbers.

    Returns ``*by, metric, value``.  When two points land on the same rank only
    the first label in ``points`` is kept.  NULL values are ignored.

    Values are counted per (group, value) first, combining inside each task. A
    group's range is then cut into equal slices, as many as a slice has values
    (up to a factor of two). Counting the rows of every slice shows which one
    holds a rank, and only the values of that slice are sorted. So no task walks more
    than about twice the square root of a group's range, however many rows it has.
    """
    by = list(by)
    present = df.where(F.col(value).isNotNull())
    counts = present.groupBy(*by, F.col(value).cast("bigint").alias("value")).agg(F.count("*").alias("_cnt"))
    sizes = counts.groupBy(*by).agg(F.sum("_cnt").alias("_n"), F.min("value").alias("_low"), F.max("value").alias("_high"))
    half_the_bits = F.call_function("div", F.length(F.bin(F.col("_high") - F.col("_low"))) + 1, F.lit(2)).cast("int")
    ranges = sizes.select(*by, "_low", half_the_bits.alias("_bits"))
    slice_of = F.call_function("shiftright", F.col("value") - F.col("_low"), F.col("_bits"))
    sliced = _join(counts, ranges, by).select(*by, "value", "_cnt", slice_of.alias("_slice"))
    slices = sliced.groupBy(*by, "_slice").agg(F.sum("_cnt").alias("_cnt"))
    held = _holding(slices, _targets(sizes, by, points), by, "_slice")
    return _holding(sliced, held, [*by, "_slice"], "value").select(*by, "metric", "value")


def approx_percentiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    points: Sequence[tuple[float, str]] = DEFAULT_POINTS,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate percentiles per group from a mergeable quantile sketch.

    One row per group and point (always all points).  The rank error is at
    most ``n / accuracy``; the sketch is built partially in each task and
    merged, so memory per group is bounded whatever the group size.
    """
    by = list(by)
    qs = F.percentile_approx(F.col(value), [p for p, _ in points], accuracy).alias("_qs")
    labels = F.array(*[F.lit(label) for _, label in points])
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*by)
        .agg(qs)
        .select(*by, F.arrays_zip(labels.alias("metric"), F.col("_qs").alias("value")).alias("_z"))
        .select(*by, F.explode("_z").alias("_p"))
        .select(*by, F.col("_p.metric").alias("metric"), F.col("_p.value").alias("value"))
    )
