"""Streaming jobs over a folder that receives files in arrival order, with a stop and restart."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tallyframe.functions.calendar import utc_date
from tallyframe.plans import ledger, sales, subscriptions
from tallyframe.sources.schemas import CUSTOMER_TRANSACTIONS
from tallyframe.sources.tables import read_table
from tallyframe.streaming import jobs

from .compare import assert_same_rows, spark_rows
from .conftest import data_dir


def _land_by_month(df, landing, months):
    for m in months:
        df.where(F.trunc(utc_date("recorded_at"), "month") == F.lit(m)).coalesce(1).write.mode("append").parquet(landing)


def _months(df):
    keyed = df.select(F.trunc(utc_date("recorded_at"), "month").alias("m")).distinct().orderBy("m")
    return [r.m for r in keyed.collect()]


def test_trial_starts_and_closing_balances_survive_restart(spark, scratch_dir):
    base = data_dir("odd")
    subs = read_table(spark, base, "subscriptions")
    txns = read_table(spark, base, "customer_transactions")
    for table, run, expected in (
        (subs, lambda l, s, c: jobs.run_trial_starts(spark, l, s, c, max_files=3), subscriptions.monthly_trial_starts(subs)),
        (txns, lambda l, s, c: jobs.run_activity_spells(spark, l, s, c, max_files=3), ledger.activity_spells(txns)),
        (txns, lambda l, s, c: jobs.run_closing_balances(spark, l, s, c, max_files=3), ledger.monthly_closing_balances(txns)),
    ):
        root = os.path.join(scratch_dir, str(id(run)))
        landing, sink, ckpt = (os.path.join(root, p) for p in ("landing", "sink", "ckpt"))
        months = _months(table)
        _land_by_month(table, landing, months[: len(months) // 2])
        run(landing, sink, ckpt)
        _land_by_month(table, landing, months[len(months) // 2 :])
        result = run(landing, sink, ckpt)
        assert_same_rows(spark_rows(result), spark_rows(expected), "stream")
        # Running again with nothing new changes nothing.
        assert_same_rows(spark_rows(run(landing, sink, ckpt)), spark_rows(expected), "idle rerun")


def test_a_late_row_makes_one_spell_of_two(spark, scratch_dir):
    landing, sink, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "sink", "ckpt"))

    def arrive(*days):
        made = [(1, dt.date(2020, 1, 1) + dt.timedelta(days=d), "deposit", 10, dt.datetime(2020, 9, 1, tzinfo=dt.timezone.utc)) for d in days]
        spark.createDataFrame(made, CUSTOMER_TRANSACTIONS).coalesce(1).write.mode("append").parquet(landing)
        rows = jobs.run_activity_spells(spark, landing, sink, ckpt).collect()
        return sorted(((r.spell_start - dt.date(2020, 1, 1)).days, (r.spell_end - dt.date(2020, 1, 1)).days, r.transactions, r.balance_change) for r in rows)

    assert arrive(0, 30, 61) == [(0, 30, 2, 20), (61, 61, 1, 10)]
    assert arrive(92, 200) == [(0, 30, 2, 20), (61, 61, 1, 10), (92, 92, 1, 10), (200, 200, 1, 10)]
    assert arrive(31, 15, 15) == [(0, 61, 6, 60), (92, 92, 1, 10), (200, 200, 1, 10)]


def test_daily_type_totals_emit_each_day_once(spark, scratch_dir):
    base = data_dir("odd")
    txns = read_table(spark, base, "customer_transactions")
    landing, sink, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "sink", "ckpt"))
    months = _months(txns)
    _land_by_month(txns, landing, months[: len(months) // 2])
    jobs.run_daily_type_totals(spark, landing, sink, ckpt, max_files=4)
    _land_by_month(txns, landing, months[len(months) // 2 :])
    jobs.run_daily_type_totals(spark, landing, sink, ckpt, max_files=4)
    result = jobs.close_daily_type_totals(spark, sink)
    assert_same_rows(spark_rows(result), spark_rows(ledger.daily_type_totals(txns)), "daily totals")
    assert result.count() == result.select("day", "txn_type").distinct().count()


def test_daily_type_totals_close_days_by_arrival(spark, scratch_dir):
    landing, sink, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "sink", "ckpt"))

    def arrive(*rows):
        made = [(1, day, "deposit", amount, dt.datetime.combine(recorded, dt.time(12), dt.timezone.utc)) for day, amount, recorded in rows]
        spark.createDataFrame(made, CUSTOMER_TRANSACTIONS).coalesce(1).write.mode("append").parquet(landing)
        return {r.day: r.total_amount for r in jobs.run_daily_type_totals(spark, landing, sink, ckpt).collect()}

    first, second, future = dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(2999, 1, 1)
    assert arrive((first, 1, first), (future, 5, first)) == {}
    assert arrive((first, 2, dt.date(2020, 1, 8)), (second, 4, second)) == {}
    assert arrive((first, 100, dt.date(2020, 1, 9))) == {first: 3}
    assert {r.day: r.total_amount for r in jobs.close_daily_type_totals(spark, sink).collect()} == {first: 3, second: 4, future: 5}
    # The stream goes on after a close.
    assert arrive((second, 8, dt.date(2020, 1, 9)), (second, 100, dt.date(2020, 1, 10))) == {first: 3, second: 12, future: 5}


def test_clean_weekly_sales_stream_keeps_every_row_once(spark, scratch_dir):
    base = data_dir("odd")
    raw = read_table(spark, base, "weekly_sales")
    landing, sink, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "sink", "ckpt"))
    parts = raw.withColumn("_p", F.pmod(F.xxhash64(*raw.columns), F.lit(4)))
    for i in range(2):
        parts.where(F.col("_p") == i).drop("_p").coalesce(1).write.mode("append").parquet(landing)
    jobs.run_clean_weekly_sales(spark, landing, sink, ckpt, max_files=1)
    for i in range(2, 4):
        parts.where(F.col("_p") == i).drop("_p").coalesce(1).write.mode("append").parquet(landing)
    result = jobs.run_clean_weekly_sales(spark, landing, sink, ckpt, max_files=1)
    assert result.columns == list(sales.CLEAN_COLUMNS)
    assert_same_rows(spark_rows(result), spark_rows(sales.clean_weekly_sales(raw)), "clean stream")


def test_stateful_streams_keep_state_on_disk_unless_the_session_chose(spark):
    before = spark.conf.get(jobs.STATE_STORE_KEY, None)
    try:
        spark.conf.unset(jobs.STATE_STORE_KEY)
        jobs.use_disk_state(spark)
        assert spark.conf.get(jobs.STATE_STORE_KEY) == jobs.DISK_STATE_STORE
        chosen = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
        spark.conf.set(jobs.STATE_STORE_KEY, chosen)
        jobs.use_disk_state(spark)
        assert spark.conf.get(jobs.STATE_STORE_KEY) == chosen
    finally:
        if before is None:
            spark.conf.unset(jobs.STATE_STORE_KEY)
        else:
            spark.conf.set(jobs.STATE_STORE_KEY, before)
