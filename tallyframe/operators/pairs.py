"""Statistics over every (from-event, to-event) pair of an entity, without listing the pairs.

An entity with ``a`` from-events and ``b`` to-events has ``a * b`` pairs.
Listing them costs quadratic work on an entity with many events; the
statistics the reports need can instead be read from per-entity counts,
sums and running counts, which stay linear in the number of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _flagged(df: DataFrame, key: str, time: str, from_cond: Column, to_cond: Column) -> DataFrame:
    return df.select(
        F.col(key).alias("_key"),
        F.unix_date(F.col(time)).alias("_day"),
        F.coalesce(from_cond, F.lit(False)).alias("_is_from"),
        F.coalesce(to_cond, F.lit(False)).alias("_is_to"),
    ).where(F.col("_is_from") | F.col("_is_to"))


def pair_gap_totals(
    df: DataFrame, key: str, time: str, from_cond: Column, to_cond: Column
) -> DataFrame:
    """One row: ``pairs`` with a gap, and ``gap_sum``, the sum of (to day - from day) over them.

    Per entity, the gaps of all pairs of dated events add up to
    ``n_from * sum_to - n_to * sum_from``; pairs with a NULL day have no gap.
    """
    f = _flagged(df, key, time, from_cond, to_cond)
    dated = F.col("_day").isNotNull()
    per_key = f.groupBy("_key").agg(
        F.count_if(F.col("_is_from") & dated).cast(_WIDE).alias("nf"),
        F.sum(F.when(F.col("_is_from"), F.col("_day"))).cast(_WIDE).alias("sf"),
        F.count_if(F.col("_is_to") & dated).cast(_WIDE).alias("nt"),
        F.sum(F.when(F.col("_is_to"), F.col("_day"))).cast(_WIDE).alias("st"),
    )
    return per_key.agg(
        F.sum(F.col("nf") * F.col("nt")).cast(_WIDE).alias("pairs"),
        F.sum(
            F.coalesce(F.col("nf") * F.col("st"), F.lit(0))
            - F.coalesce(F.col("nt") * F.col("sf"), F.lit(0))
        ).cast(_WIDE).alias("gap_sum"),
    )


def bin_label(lower: Column | int, upper: Column | int) -> Column:
    """Text label ``'<lower>-<upper>'`` of an upper-inclusive bin."""
    lo = lower if isinstance(lower, Column) else F.lit(lower)
    hi = upper if isinstance(upper, Column) else F.lit(upper)
    return F.concat(lo.cast("string"), F.lit("-"), hi.cast("string"))


def pair_gap_histogram(
    df: DataFrame,
    key: str,
    time: str,
    from_cond: Column,
    to_cond: Column,
    width: int,
    bins: int,
) -> DataFrame:
    """Pairs per gap bin: ``bin`` and ``pairs``; bins with no pair are absent.

    Bin 1 is ``'0-<width>'`` and takes every gap up to ``width`` (negative
    gaps included); bin k takes ``((k-1)*width, k*width]`` and is labelled
    ``'<(k-1)*width+1>-<k*width>'``.  Gaps over ``bins*width`` and pairs with a
    NULL day fall in bin NULL.

    With ``C(x)`` the number of an entity's dated from-events on or before day
    ``x`` and ``n`` their total, a to-event on day ``a`` pairs with
    ``n - C(a - g - 1)`` from-events whose gap is at most ``g``.  ``C`` is read
    at ``bins`` probe days per distinct to-day with one running count per
    entity, so the work is linear in the events.
    """
    f = _flagged(df, key, time, from_cond, to_cond)
    dated = F.col("_day").isNotNull()

    undated = (
        f.groupBy("_key")
        .agg(
            F.count_if("_is_from").cast(_WIDE).alias("fa"),
            F.count_if(F.col("_is_from") & dated).cast(_WIDE).alias("fd"),
            F.count_if("_is_to").cast(_WIDE).alias("ta"),
            F.count_if(F.col("_is_to") & dated).cast(_WIDE).alias("td"),
        )
        .select(
            F.lit(bins + 1).alias("_bin"),
            (F.col("fa") * F.col("ta") - F.col("fd") * F.col("td")).cast(_WIDE).alias("_n"),
        )
    )

    froms = (
        f.where(F.col("_is_from") & dated)
        .groupBy("_key", "_day")
        .agg(F.count("*").alias("_w"))
        .select("_key", "_day", F.lit(0).alias("_kind"), F.col("_w"),
                F.lit(None).cast("int").alias("_j"), F.lit(None).cast("bigint").alias("_ca"))
    )
    probes = (
        f.where(F.col("_is_to") & dated)
        .groupBy("_key", "_day")
        .agg(F.count("*").alias("_ca"))
        .select("_key", "_day", "_ca", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("_j"))
        .select(
            "_key",
            (F.col("_day") - F.col("_j") * width - 1).alias("_day"),
            F.lit(1).alias("_kind"),
            F.lit(0).cast("bigint").alias("_w"),
            "_j",
            "_ca",
        )
    )
    w_run = (
        Window.partitionBy("_key")
        .orderBy("_day", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    w_all = Window.partitionBy("_key")
    counted = (
        froms.unionByName(probes)
        .withColumn("_c", F.sum("_w").over(w_run).cast(_WIDE))
        .withColumn("_nf", F.sum("_w").over(w_all).cast(_WIDE))
        .where(F.col("_kind") == 1)
    )
    ca = F.col("_ca").cast(_WIDE)
    # Probe j takes C_j away from bin j and hands it to bin j+1; bin 1 starts from n.
    contributions = counted.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("_j").alias("_bin"),
                    ((F.when(F.col("_j") == 1, F.col("_nf")).otherwise(F.lit(0)) - F.col("_c")) * ca)
                    .cast(_WIDE).alias("_n"),
                ),
                F.struct(
                    (F.col("_j") + 1).alias("_bin"),
                    (F.col("_c") * ca).cast(_WIDE).alias("_n"),
                ),
            )
        ).alias("_p")
    ).select("_p._bin", "_p._n")

    totals = (
        contributions.unionByName(undated)
        .groupBy("_bin")
        .agg(F.sum("_n").alias("_n"))
        .where(F.col("_n") > 0)
    )
    label = (
        F.when(F.col("_bin") == 1, bin_label(0, width))
        .when(
            F.col("_bin") <= bins,
            bin_label((F.col("_bin") - 1) * width + 1, F.col("_bin") * width),
        )
    )
    return totals.select(label.alias("bin"), F.col("_n").cast("bigint").alias("pairs"))


def ordered_pairs(
    df: DataFrame,
    key: str,
    time: str,
    from_cond: Column,
    to_cond: Column,
    to_filter: Column | None = None,
) -> DataFrame:
    """Every (from, to) pair of an entity with from-day strictly before to-day.

    Returns ``key``, ``from_time``, ``to_time``, one row per pair of input rows
    (repeated rows give repeated pairs).  Each side is first reduced to
    distinct (key, day) with a count, the join works on those, and the counts
    are expanded back at the end, so repeated rows do not multiply join work.
    ``to_filter`` restricts the to-events (for example to one year) before the join.
    """
    froms = (
        df.where(from_cond & F.col(time).isNotNull())
        .groupBy(key, time)
        .agg(F.count("*").alias("_nf"))
        .select(F.col(key), F.col(time).alias("from_time"), "_nf")
    )
    tos = df.where(to_cond & F.col(time).isNotNull())
    if to_filter is not None:
        tos = tos.where(to_filter)
    tos = tos.groupBy(key, time).agg(F.count("*").alias("_nt")).select(
        F.col(key), F.col(time).alias("to_time"), "_nt"
    )
    joined = froms.join(tos, on=key).where(F.col("from_time") < F.col("to_time"))
    return joined.select(
        key,
        "from_time",
        "to_time",
        F.explode(F.array_repeat(F.lit(1), (F.col("_nf") * F.col("_nt")).cast("int"))).alias("_r"),
    ).drop("_r")
