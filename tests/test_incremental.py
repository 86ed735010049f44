"""Daily merges: applied day by day, all at once, or again, they give the batch result."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tallyframe.functions.calendar import utc_date
from tallyframe.plans import incremental, ledger, subscriptions
from tallyframe.sources.tables import read_table

from .compare import assert_same_rows, spark_rows
from .conftest import data_dir


def test_closing_balance_upsert_day_by_day_then_catch_up(spark, scratch_dir):
    base = data_dir("odd")
    txns = read_table(spark, base, "customer_transactions")
    state = os.path.join(scratch_dir, "balances")
    days = incremental.pending_days(spark, txns, utc_date("recorded_at"), state)
    first_days = days[:3]
    for d in first_days:
        incremental.apply_ledger_days(spark, state, txns, [d])
    # After each batch the table equals the report over the rows recorded so far.
    upto = txns.where(utc_date("recorded_at") <= F.lit(first_days[-1]))
    assert_same_rows(
        spark_rows(incremental.stored_balances(spark, state)),
        spark_rows(ledger.monthly_closing_balances(upto)),
        "after three days",
    )
    # Re-applying a day changes nothing.
    incremental.apply_ledger_days(spark, state, txns, [first_days[1]])
    assert_same_rows(
        spark_rows(incremental.stored_balances(spark, state)),
        spark_rows(ledger.monthly_closing_balances(upto)),
        "re-applied day",
    )
    # A restart resumes at the first unapplied day and catches up in one merge.
    final = incremental.closing_balance_upsert(spark, base, state)
    assert_same_rows(spark_rows(final), spark_rows(ledger.monthly_closing_balances(txns)), "caught up")
    assert incremental.pending_days(spark, txns, utc_date("recorded_at"), state) == []


def test_current_plan_upsert_matches_single_pass(spark, scratch_dir):
    base = data_dir("odd")
    subs = read_table(spark, base, "subscriptions")
    plans = read_table(spark, base, "plans")
    state = os.path.join(scratch_dir, "plans")
    days = incremental.pending_days(spark, subs, utc_date("recorded_at"), state)
    # Apply late days first: a late row must never replace a later event.
    incremental.apply_plan_days(spark, state, subs, days[-5:])
    incremental.apply_plan_days(spark, state, subs, days[:5])
    result = incremental.current_plan_upsert(spark, base, state, days_per_merge=200)
    assert_same_rows(spark_rows(result), spark_rows(subscriptions.current_plan(subs, plans)), "current plan")
    again = incremental.current_plan_upsert(spark, base, state)
    assert_same_rows(spark_rows(again), spark_rows(result), "second run")


def test_late_row_revises_its_month_and_later_months_only(spark, scratch_dir):
    from tallyframe.sources.schemas import CUSTOMER_TRANSACTIONS

    D = dt.date.fromisoformat

    def at(day):
        return dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)

    rows = [
        (1, D("2020-01-10"), "deposit", 100, at("2020-04-01")),
        (1, D("2020-02-05"), "withdrawal", 30, at("2020-04-01")),
        (1, D("2020-03-03"), "deposit", 50, at("2020-04-01")),
        (2, D("2020-01-20"), "deposit", 200, at("2020-04-01")),
        (1, D("2020-02-20"), "purchase", 40, at("2020-04-02")),  # late row for February
        (2, D("2020-04-01"), "deposit", 10, at("2020-04-02")),
        (3, D("2020-03-31"), "deposit", 5, at("2020-04-02")),
    ]
    txns = spark.createDataFrame(rows, CUSTOMER_TRANSACTIONS)
    state = os.path.join(scratch_dir, "late")
    incremental.apply_ledger_days(spark, state, txns, [dt.date(2020, 4, 1)])
    incremental.apply_ledger_days(spark, state, txns, [dt.date(2020, 4, 2)])
    got = {(r.customer_id, str(r.end_of_month)): r.closing_balance for r in incremental.stored_balances(spark, state).collect()}
    assert got == {
        (1, "2020-01-31"): 100,
        (1, "2020-02-29"): 30,
        (1, "2020-03-31"): 80,
        (2, "2020-01-31"): 200,
        (2, "2020-04-30"): 210,
        (3, "2020-03-31"): 5,
    }
    assert_same_rows(
        spark_rows(incremental.stored_balances(spark, state)),
        spark_rows(ledger.monthly_closing_balances(txns)),
        "late row",
    )


def test_rows_added_to_applied_and_earlier_days_are_merged(spark, scratch_dir):
    # Made-up rows: after 7 January was merged, one more row arrives for it and one for the day before.
    def at(day):
        return dt.datetime(2020, 1, day, 12, tzinfo=dt.timezone.utc)

    base, state = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "state")
    table = os.path.join(base, "customer_transactions.parquet")
    schema = "customer_id long, txn_date date, txn_type string, txn_amount long, recorded_at timestamp"
    row = lambda amount, day: (1, dt.date(2020, 1, 5), "deposit", amount, at(day))
    spark.createDataFrame([row(100, 7)], schema).write.parquet(table)
    assert [r.closing_balance for r in incremental.closing_balance_upsert(spark, base, state).collect()] == [100]
    spark.createDataFrame([row(10, 6), row(6, 7)], schema).write.mode("append").parquet(table)
    assert [r.closing_balance for r in incremental.closing_balance_upsert(spark, base, state).collect()] == [116]


def test_merge_broken_off_before_it_was_marked_is_repeated(spark, scratch_dir, monkeypatch):
    base, state = data_dir("odd"), os.path.join(scratch_dir, "state")
    with monkeypatch.context() as m:
        m.setattr(incremental, "_mark_applied", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        try:
            incremental.closing_balance_upsert(spark, base, state)
        except RuntimeError:
            pass
    txns = read_table(spark, base, "customer_transactions")
    result = incremental.closing_balance_upsert(spark, base, state)
    assert_same_rows(spark_rows(result), spark_rows(ledger.monthly_closing_balances(txns)), "after a stop")
