"""Incremental maintenance of stored tables: daily merges that a scheduler runs once per day.

The merge of balances stores the sums by customer and month of each recorded day in a folder of
that day, and the table is read from all of these folders. Applying a day again replaces its folder, so a
repeated or broken-off merge changes nothing, and a late row only adds to the day it was
recorded on. Plan events compete instead of adding up, so their merge just appends the
latest of each customer: to apply a day twice does no harm.

Both jobs keep a progress table of the rows seen by day. A day is applied in full
whenever the source holds more rows of it than that, be it new or long past.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.calendar import utc_date
from tallyframe.functions.ledger import normalized_type, signed_amount
from tallyframe.operators.dims import join_dimension
from tallyframe.operators.events import latest_per_key
from tallyframe.operators.intervals import merge_spells
from tallyframe.plans.ledger import LONGEST_PAUSE, activity_spells
from tallyframe.sources.tables import output_root, read_table

NETS = "customer_id long, end_of_month date, net long, part string"
EVENTS = "customer_id long, start_date date, plan_id int"
DAY_SUMS = "day date, txn_type string, total_amount long, transaction_count long, recorded_until timestamp, part string"
FINISHED_DAYS = "day date, txn_type string, total_amount long, transaction_count long, part string"
SPELLS = "customer_id long, spell_start date, spell_end date, transactions long, balance_change long, part string"
PROGRESS = "batch_day date, n long"


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], T.StructType.fromDDL(schema))


def _replace_parts(df: DataFrame, path: str) -> None:
    """Replace the folders of ``path`` for the ``part`` values in ``df``; keep the rest.

    The rebalance hint gives each folder few files, and adaptive execution still
    splits a folder too large for one task.
    """
    (
        df.hint("rebalance", "part")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("part")
        .parquet(path)
    )


def _rows_by_day(rows: DataFrame, day: Column) -> DataFrame:
    return rows.groupBy(day.alias("batch_day")).agg(F.count("*").alias("n"))


def _mark_applied(spark: SparkSession, state_dir: str, counts: list) -> None:
    progress = spark.createDataFrame([(r.batch_day, r.n) for r in counts], PROGRESS)
    progress.write.mode("append").parquet(posixpath.join(state_dir, "progress"))


def recorded_between(first: dt.date, last: dt.date, column: str = "recorded_at") -> Column:
    """Rows recorded from ``first`` through ``last`` (UTC days), as a range the Parquet scan can use."""
    start = dt.datetime.combine(first, dt.time(), tzinfo=dt.timezone.utc)
    end = dt.datetime.combine(last, dt.time(), tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
    return (F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end))


def pending_days(spark: SparkSession, rows: DataFrame, day_col: Column, state_dir: str) -> list[dt.date]:
    """Recorded days with more rows than were there when they were last applied, oldest first."""
    seen = _read_or_empty(spark, posixpath.join(state_dir, "progress"), PROGRESS)
    seen = seen.groupBy("batch_day").agg(F.max("n").alias("seen"))
    todo = _rows_by_day(rows.where(day_col.isNotNull()), day_col).join(seen, "batch_day", "left")
    return [r[0] for r in todo.where("n > coalesce(seen, 0)").select("batch_day").orderBy("batch_day").collect()]


def store_monthly_nets(txns: DataFrame, state_dir: str, part: Column) -> None:
    """Store the signed totals by customer and month of some ledger rows, under the part each row belongs to.

    All rows of a part must be given at once: they replace what was stored for it.
    """
    nets = (
        txns.where(F.col("txn_date").isNotNull())
        .groupBy("customer_id", F.last_day("txn_date").alias("end_of_month"), part.cast("string").alias("part"))
        .agg(F.sum(signed_amount()).cast("bigint").alias("net"))
    )
    _replace_parts(nets, posixpath.join(state_dir, "nets"))


def stored_balances(spark: SparkSession, state_dir: str) -> DataFrame:
    """The monthly closing balances of all stored parts."""
    nets = _read_or_empty(spark, posixpath.join(state_dir, "nets"), NETS)
    months = nets.groupBy("customer_id", "end_of_month").agg(F.sum("net").alias("net"))
    running = Window.partitionBy("customer_id").orderBy("end_of_month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select("customer_id", "end_of_month", F.sum("net").over(running).cast("bigint").alias("closing_balance"))


def store_spells(txns: DataFrame, state_dir: str, part: str) -> None:
    """Store the activity spells of the ledger rows of a part, in place of what was stored for it."""
    _replace_parts(activity_spells(txns).withColumn("part", F.lit(part)), posixpath.join(state_dir, "spells"))


def stored_spells(spark: SparkSession, state_dir: str) -> DataFrame:
    """The activity spells of all stored parts: those that touch, or lie a short pause apart, are one."""
    spells = _read_or_empty(spark, posixpath.join(state_dir, "spells"), SPELLS)
    return merge_spells(spells, "customer_id", LONGEST_PAUSE, ["transactions", "balance_change"])


def store_day_sums(txns: DataFrame, state_dir: str, part: str, max_late_days: int) -> None:
    """Store the totals by day and type of the ledger rows of a part, in place of what was stored for it.

    A row counts when it is recorded before ``txn_date + max_late_days + 1`` (UTC). Others only show how far recording has come.
    """
    on_time = utc_date("recorded_at") < F.date_add("txn_date", max_late_days + 1)
    sums = txns.groupBy(F.col("txn_date").alias("day"), normalized_type("txn_type").alias("txn_type")).agg(
        F.sum(F.when(on_time, F.col("txn_amount"))).cast("bigint").alias("total_amount"),
        F.count(F.when(on_time, 1)).alias("transaction_count"),
        F.max("recorded_at").alias("recorded_until"),
    )
    _replace_parts(sums.withColumn("part", F.lit(part)), posixpath.join(state_dir, "sums"))


def _day_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy("day", "txn_type").agg(F.sum("total_amount").alias("total_amount"), F.sum("transaction_count").alias("transaction_count"))


def finish_days(spark: SparkSession, state_dir: str, part: str, max_late_days: int | None) -> None:
    """Write the totals of finished days that are not written yet, under ``part``.

    A day is finished once a row was recorded more than ``max_late_days`` after its end; with None, every day is.
    Of a day written before, only what has come in since is added.
    """
    sums = _read_or_empty(spark, posixpath.join(state_dir, "sums"), DAY_SUMS)
    totals = _day_totals(sums.where("transaction_count > 0"))
    if max_late_days is not None:
        until = sums.agg(F.max("recorded_until").alias("recorded_until")).select(utc_date("recorded_until")).first()[0]
        totals = totals.where(F.date_add("day", max_late_days + 1) <= F.lit(until))
    path = posixpath.join(state_dir, "days")
    written = _day_totals(_read_or_empty(spark, path, FINISHED_DAYS).where(F.col("part") != part)).alias("w")
    same = (F.col("t.day") == F.col("w.day")) & F.col("t.txn_type").eqNullSafe(F.col("w.txn_type"))
    new = totals.alias("t").join(written, same, "left").select(
        "t.day", "t.txn_type",
        (F.col("t.total_amount") - F.coalesce("w.total_amount", F.lit(0))).alias("total_amount"),
        (F.col("t.transaction_count") - F.coalesce("w.transaction_count", F.lit(0))).alias("transaction_count"),
        F.lit(part).alias("part"),
    )
    _replace_parts(new.where("transaction_count > 0"), path)


def finished_days(spark: SparkSession, state_dir: str) -> DataFrame:
    """The totals of all days written by ``finish_days``."""
    return _day_totals(_read_or_empty(spark, posixpath.join(state_dir, "days"), FINISHED_DAYS))


def apply_ledger_days(spark: SparkSession, state_dir: str, txns: DataFrame, days: list[dt.date]) -> None:
    """Store the sums of all ledger rows recorded on ``days`` and mark the days applied."""
    if not days:
        return
    day = utc_date("recorded_at")
    rows = txns.where(recorded_between(min(days), max(days)) & day.isin(days))
    counts = _rows_by_day(rows, day).collect()
    store_monthly_nets(rows, state_dir, day)
    _mark_applied(spark, state_dir, counts)


def closing_balance_upsert(
    spark: SparkSession,
    base_dir: str,
    state_dir: str,
    days_per_merge: int | None = None,
) -> DataFrame:
    """Merge every recorded day of the ledger that has new rows, oldest first; return the balances.

    Run daily, this merges one day and those that got late deliveries. After a
    stop it catches up on all pending days, ``days_per_merge`` at a time (all at once
    by default); the result is the same as merging them one by one.
    """
    txns = read_table(spark, base_dir, "customer_transactions")
    pending = pending_days(spark, txns, utc_date("recorded_at"), state_dir)
    step = days_per_merge or max(len(pending), 1)
    for i in range(0, len(pending), step):
        apply_ledger_days(spark, state_dir, txns, pending[i : i + step])
    return stored_balances(spark, state_dir)


def apply_plan_days(spark: SparkSession, state_dir: str, subs: DataFrame, days: list[dt.date]) -> None:
    """Add each customer's latest plan event among those recorded on ``days`` and mark the days applied."""
    if not days:
        return
    day = utc_date("recorded_at")
    rows = subs.where(recorded_between(min(days), max(days)) & day.isin(days))
    counts = _rows_by_day(rows, day).collect()
    events = rows.where(F.col("plan_id").isNotNull() & F.col("start_date").isNotNull())
    latest = latest_per_key(events, "customer_id", ["start_date", "plan_id"], [])
    latest.write.mode("append").parquet(posixpath.join(state_dir, "plan_events"))
    _mark_applied(spark, state_dir, counts)


def current_plan_upsert(
    spark: SparkSession,
    base_dir: str,
    state_dir: str,
    days_per_merge: int | None = None,
) -> DataFrame:
    """Merge every recorded day of plan events that has new rows; return the current plan per customer.

    Stored events compete on (start_date, plan_id) and the greater wins, so the order of days does not matter.
    """
    subs = read_table(spark, base_dir, "subscriptions")
    pending = pending_days(spark, subs, utc_date("recorded_at"), state_dir)
    step = days_per_merge or max(len(pending), 1)
    for i in range(0, len(pending), step):
        apply_plan_days(spark, state_dir, subs, pending[i : i + step])
    events = _read_or_empty(spark, posixpath.join(state_dir, "plan_events"), EVENTS)
    current = latest_per_key(events, "customer_id", ["start_date", "plan_id"], [])
    plans = read_table(spark, base_dir, "plans").select("plan_id", "plan_name")
    named = join_dimension(current, plans, "plan_id", "left")
    return named.select("customer_id", "plan_id", "plan_name", "start_date")


def run_closing_balance_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    return closing_balance_upsert(spark, base_dir, posixpath.join(output_root(spark), "closing_balance_upsert"))


def run_current_plan_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_plan_upsert(spark, base_dir, posixpath.join(output_root(spark), "current_plan_upsert"))
