"""A ledger where one account holds a third of all rows: results stay exact and the
per-account work is pre-aggregated before any shuffle."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import random

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import parts
from tallyframe.plans import ledger
from tallyframe.plans.sql import reference_sql
from tallyframe.sources import ingest
from tallyframe.sources.schemas import CUSTOMER_TRANSACTIONS

from .compare import assert_same_rows, spark_rows
from .conftest import duck_for

HOT = 5


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    rng = random.Random(11)
    # Made-up ledger rows; types include case and spacing variants and NULLs on purpose.
    types = ["deposit", "purchase", "withdrawal", "Deposit", " deposit", None]
    rows = []
    for i in range(3000):
        cust = HOT if i % 3 == 0 else rng.randint(100, 400)
        day = None if rng.random() < 0.01 else dt.date(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 540))
        amount = None if rng.random() < 0.01 else rng.randint(0, 2500)
        rec = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=rng.randint(0, 800_000))
        rows.append((cust, day, rng.choice(types), amount, rec))
    rows += rows[:30]  # double deliveries
    base = str(tmp_path_factory.mktemp("skewed"))
    spark.createDataFrame(rows, CUSTOMER_TRANSACTIONS).repartition(8).write.parquet(
        os.path.join(base, "customer_transactions.parquet")
    )
    return base


@pytest.mark.parametrize(
    "name",
    [
        "monthly_closing_balances",
        "daily_closing_balances",
        "balance_growth_pairs",
        "monthly_balances_filled",
        "first_deposit_day",
        "customer_ledger_summary",
        "transaction_amount_percentiles",
        "avg_deposits",
    ],
)
def test_hot_account_results_match_reference(spark, skewed_dir, name):
    df = getattr(ledger, f"run_{name}")(spark, skewed_dir)
    res = duck_for(skewed_dir).execute(reference_sql(name))
    assert_same_rows(spark_rows(df), res.fetchall(), name)


def test_balances_combine_inside_tasks_before_the_shuffle(spark, skewed_dir):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        ledger.run_monthly_closing_balances(spark, skewed_dir).explain()
    plan = out.getvalue()
    # The partial aggregate sits below the first exchange: raw rows never cross the network.
    first_exchange = plan.rindex("Exchange hashpartitioning")
    assert "HashAggregate" in plan[first_exchange:]
    assert "partial_sum" in plan[first_exchange:]


def _tasks_with_rows(df):
    return df.select(F.spark_partition_id().alias("task")).distinct().count()


def test_balance_history_is_dealt_to_more_tasks_as_the_ledger_grows(spark, skewed_dir, monkeypatch):
    monkeypatch.setattr(parts, "TASK_ROWS", 100)
    df = ledger.run_closing_balance_history(spark, skewed_dir)
    assert _tasks_with_rows(df) > 20
    res = duck_for(skewed_dir).execute(reference_sql("closing_balance_history"))
    assert_same_rows(spark_rows(df), res.fetchall(), "closing_balance_history")


@pytest.mark.parametrize("name", ["daily_closing_balances", "monthly_average_balances"])
def test_daily_balances_are_dealt_to_more_tasks_as_the_ledger_grows(spark, skewed_dir, monkeypatch, name):
    monkeypatch.setattr(parts, "TASK_ROWS", 100)
    df = getattr(ledger, f"run_{name}")(spark, skewed_dir)
    assert _tasks_with_rows(df) > 20
    res = duck_for(skewed_dir).execute(reference_sql(name))
    assert_same_rows(spark_rows(df), res.fetchall(), name)


def test_double_deliveries_are_dealt_to_more_tasks_as_the_ledger_grows(spark, skewed_dir, monkeypatch):
    monkeypatch.setattr(parts, "TASK_ROWS", 100)
    rows = spark.read.parquet(os.path.join(skewed_dir, "customer_transactions.parquet"))
    checked = ingest.transactions_checked(rows)
    assert _tasks_with_rows(checked) > 20
    assert checked.count() == len(set(rows.collect())) < rows.count()
