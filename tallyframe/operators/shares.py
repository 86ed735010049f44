"""Shares of a total: pivoted category shares, share of the grand total, ratios of sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.exact import exact_ratio
from tallyframe.operators.pairs import bin_label


def pivot_share(
    df: DataFrame,
    by: Sequence[str],
    category: str,
    values: Sequence[str],
    measure: str,
    names: Sequence[str],
    digits: int = 2,
) -> DataFrame:
    """Per ``by`` group, each listed category's percent of the group's total ``measure``.

    One aggregation computes every category sum and the total together.  The
    total includes unlisted categories.  A share is NULL when its category
    has no row in the group or the total is 0 or NULL.
    """
    sums = [
        F.sum(F.when(F.col(category) == v, F.col(measure))).alias(f"_s{i}")
        for i, v in enumerate(values)
    ]
    present = [
        F.count_if(F.col(category) == v).alias(f"_c{i}") for i, v in enumerate(values)
    ]
    agg = df.groupBy(*by).agg(F.sum(measure).alias("_total"), *sums, *present)
    shares = [
        F.when(F.col(f"_c{i}") > 0, exact_ratio(F.col(f"_s{i}"), F.col("_total"), digits, 100)).alias(name)
        for i, name in enumerate(names)
    ]
    return agg.select(*by, *shares)


def share_of_total(df: DataFrame, measure: str, name: str, digits: int = 2) -> DataFrame:
    """Add ``name``: each row's percent of the sum of ``measure`` over all rows.

    Meant for already aggregated rows (a few groups): the total is a window
    over the whole frame, which gathers the rows into one task.
    """
    total = F.sum(measure).over(Window.partitionBy())
    return df.withColumn(name, exact_ratio(F.col(measure), total, digits, 100))


def ratio_of_sums(
    df: DataFrame, by: Sequence[str], numerator: str, denominator: str, name: str, digits: int = 0
) -> DataFrame:
    """Per group, ``sum(numerator) / sum(denominator)`` exactly rounded (a weighted mean)."""
    return df.groupBy(*by).agg(
        exact_ratio(F.sum(numerator), F.sum(denominator), digits).alias(name)
    )


def group_share(
    df: DataFrame,
    by: Sequence[str],
    within: Sequence[str],
    measure: str,
    sum_name: str,
    pct_name: str,
    digits: int = 2,
) -> DataFrame:
    """Sum of ``measure`` per ``by`` and its percent of the sum per ``within`` (a prefix of ``by``).

    Sums per ``by`` first; the window over ``within`` then only sees those
    aggregated rows.
    """
    agg = df.groupBy(*by).agg(F.sum(measure).cast("bigint").alias(sum_name))
    total = F.sum(sum_name).over(Window.partitionBy(*within))
    return agg.withColumn(pct_name, exact_ratio(F.col(sum_name), total, digits, 100))


def cohort_percent(count: Column, population: Column, digits: int = 1) -> Column:
    """``100 * count / population`` exactly rounded; NULL for an empty population."""
    return exact_ratio(count, population, digits, 100)


def cohort_share(
    subset: DataFrame,
    population: DataFrame,
    key: str,
    by: Sequence[str],
    count_name: str,
    pct_name: str,
    digits: int = 1,
) -> DataFrame:
    """Distinct ``key`` values of ``subset`` per ``by`` group, and their percent of ``population``'s.

    The population size is one scalar subquery (evaluated once), not a join.
    """
    size = population.agg(F.count_distinct(key)).scalar()
    counted = subset.groupBy(*by).agg(F.count_distinct(key).cast("bigint").alias(count_name))
    return counted.withColumn("_population", size).select(
        *by, count_name, cohort_percent(F.col(count_name), F.col("_population"), digits).alias(pct_name)
    )


def value_bin(value: Column, width: int, bins: int) -> Column:
    """Label of the upper-inclusive ``width``-wide bin of an integer ``value``.

    Bin 1 is ``'0-<width>'`` and also takes values below 0; bin k is
    ``'<(k-1)*width+1>-<k*width>'``; values over ``bins * width`` (and NULL) get NULL.
    """
    k = F.greatest(F.call_function("div", value + (width - 1), F.lit(width)), F.lit(1))
    return F.when(k == 1, bin_label(0, width)).when(k <= bins, bin_label((k - 1) * width + 1, k * width))


def duration_histogram(
    df: DataFrame, value: str, width: int, bins: int, by: Sequence[str] = (), count_name: str = "count"
) -> DataFrame:
    """Rows per (``by``, upper-inclusive bin of ``value``); empty bins are absent."""
    return df.groupBy(*by, value_bin(F.col(value), width, bins).alias("bin")).agg(
        F.count("*").cast("bigint").alias(count_name)
    )
