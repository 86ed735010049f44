"""Ordering an entity's events in time: n-th event, latest state, intervals, transitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nth_event(df: DataFrame, key: str, order: Sequence[Column], n: int) -> DataFrame:
    """Each ``key``'s ``n``-th row in ``order``; repeated rows are separate events.

    Filtering ``row_number() == n`` lets the planner keep only the first ``n``
    rows of each key inside every map task before the shuffle (a per-group
    limit), so a key with very many events ships at most ``n`` rows per task.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == n).drop("_rn")


def latest_per_key(
    df: DataFrame, key: str | list[str], order: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """One row per key: the values of ``carry`` on the row with the greatest ``order``.

    ``order`` is compared left to right (the first column is the time, the
    rest break ties, larger wins; a NULL loses to any value).  This is a
    plain aggregate (``max`` of a struct), so it combines partially inside
    each task before any shuffle and a hot key costs one row per task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    fields = list(order) + [c for c in carry if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col("_best")[c].alias(c) for c in fields]
    )


def earliest_per_key(
    df: DataFrame, key: str | list[str], order: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Like :func:`latest_per_key` with the smallest ``order`` winning (NULLs win too; filter them first)."""
    keys = [key] if isinstance(key, str) else list(key)
    fields = list(order) + [c for c in carry if c not in order]
    best = F.min(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col("_best")[c].alias(c) for c in fields]
    )


def state_as_of(
    df: DataFrame, key: str, time: str, tiebreak: str, as_of: Column, carry: Sequence[str]
) -> DataFrame:
    """Each key's latest row dated on or before ``as_of`` (ties: largest ``tiebreak``)."""
    return latest_per_key(df.where(F.col(time) <= as_of), key, [time, tiebreak], carry)


def event_sequence(df: DataFrame, key: str, time: str, tiebreak: str) -> DataFrame:
    """Number each key's events from 1 in (time, tiebreak) order and attach the next event.

    Adds ``seq``, ``next_<time>`` and ``next_<tiebreak>``.  Callers pass
    distinct events, so one key holds at most a row per (day, state).
    """
    w = Window.partitionBy(key).orderBy(F.col(time), F.col(tiebreak))
    return (
        df.withColumn("seq", F.row_number().over(w))
        .withColumn(f"next_{time}", F.lead(time).over(w))
        .withColumn(f"next_{tiebreak}", F.lead(tiebreak).over(w))
    )
