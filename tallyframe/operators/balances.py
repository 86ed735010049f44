"""Running balances per entity and period, and period-over-period growth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.exact import exact_ratio


def period_closing_balance(
    df: DataFrame, key: str, period: Column, amount: Column, period_name: str, parts: int | None = None
) -> DataFrame:
    """Closing balance of each ``key`` at the end of every period it has rows in.

    Returns ``key, <period_name>, net, closing_balance``.  Amounts are first
    summed per (key, period) - a partial aggregate inside every task, so even
    an account holding a large share of all rows ships one row per period -
    and the running total then runs over those period rows only.  The running
    total at a period's end equals the running total over the raw rows up to
    that day, because every row of the period is at or before its end.

    Where periods are so short that hardly any rows of a task share one, summing
    inside the task only fills its memory.  ``parts`` then deals the rows by (key, period)
    to that many tasks, and the sums by key to as many again.
    """
    rows = df.select(F.col(key), period.alias(period_name), amount.alias("net"))
    if parts:
        rows = rows.repartition(parts, key, period_name)
    net = rows.groupBy(key, period_name).agg(F.sum("net").cast("bigint").alias("net"))
    if parts:
        net = net.repartition(parts, key)
    w = (
        Window.partitionBy(key)
        .orderBy(period_name)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return net.withColumn("closing_balance", F.sum("net").over(w).cast("bigint"))


def with_previous(df: DataFrame, key: str, period: str, value: str) -> DataFrame:
    """Attach ``previous_<period>`` and ``previous_<value>`` from the key's preceding row."""
    w = Window.partitionBy(key).orderBy(period)
    return df.withColumn(f"previous_{period}", F.lag(period).over(w)).withColumn(
        f"previous_{value}", F.lag(value).over(w)
    )


def grows_more_than(current: Column, previous: Column, threshold_pct: int) -> Column:
    """True when ``current / previous - 1 > threshold_pct / 100`` exactly and the value grows.

    With ``previous > 0`` this is ``100 * (current - previous) > threshold_pct * previous``;
    a negative previous value never counts as growth, and 0 gives NULL.
    """
    cur = current.cast("decimal(38,0)")
    prev = previous.cast("decimal(38,0)")
    return F.when(
        prev != 0,
        (prev > 0) & ((cur - prev) * 100 > prev * threshold_pct),
    )


def period_growth(df: DataFrame, key: str, period: str, value: str, threshold_pct: int) -> DataFrame:
    """Each period against the key's previous period: previous value, growth and threshold flag.

    Keeps rows that have a previous period.  ``growth`` is ``value / previous - 1``
    (NULL for a previous value of 0); ``increased`` is the exact test of
    :func:`grows_more_than`, False when it does not hold.  ``lag`` replaces a
    self-join to the previous period and reuses the window's partitioning.
    """
    prev = with_previous(df, key, period, value).where(F.col(f"previous_{period}").isNotNull())
    cur, before = F.col(value), F.col(f"previous_{value}")
    growth = F.when(before != 0, cur.cast("double") / before.cast("double") - 1)
    flag = F.coalesce(grows_more_than(cur, before, threshold_pct), F.lit(False))
    return prev.withColumn("growth", growth).withColumn("increased", flag)


def mean_of_groups(
    df: DataFrame, keys: Sequence[str], measures: Sequence[tuple[str, Column, int, int]]
) -> DataFrame:
    """Aggregate per ``keys`` group, then average the group values with equal weight.

    ``measures`` holds ``(name, per-group integer aggregate, digits, unit)``:
    the group value counts units of ``1 / unit`` (for example a mean already
    rounded to 4 places and scaled by 10000).  Groups whose value is NULL are
    skipped; the mean is exact and rounded half away from zero.
    """
    per_group = df.groupBy(*keys).agg(*[expr.alias(f"_m{i}") for i, (_, expr, _, _) in enumerate(measures)])
    return per_group.agg(
        *[
            exact_ratio(F.sum(f"_m{i}"), F.count(f"_m{i}") * unit, digits).alias(name)
            for i, (name, _, digits, unit) in enumerate(measures)
        ]
    )


def activity_cohort(
    df: DataFrame, key: str, period: Column, counters: dict[str, Column], having: Column, count_name: str
) -> DataFrame:
    """Keys per period whose conditional row counts pass ``having``.

    ``counters`` maps a name to a row condition; each becomes the number of
    the key's rows in the period meeting it, and ``having`` may use the names.
    Returns ``period, count_name``.
    """
    per = df.groupBy(period.alias("_period"), F.col(key)).agg(
        *[F.count_if(cond).alias(name) for name, cond in counters.items()]
    )
    return per.where(having).groupBy("_period").agg(F.count("*").cast("bigint").alias(count_name))
