"""Every report with a reference SQL file matches DuckDB on the same tables.

Runs at two inputs: the 0.01 scale tables, and the small odd copy that
carries NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyframe.plans import allocation, billing, journeys, ledger, sales, subscriptions
from tallyframe.plans.sql import available, reference_sql
from tallyframe.sources import ingest
from tallyframe.sources.tables import read_table

from .compare import assert_same_rows, spark_rows
from .conftest import data_dir, duck_for

MODULES = (subscriptions, allocation, billing, journeys, ledger, sales)
RUNNERS = {
    name[len("run_"):]: getattr(m, name) for m in MODULES for name in dir(m) if name.startswith("run_")
}


def _valid(checked, cols):
    return checked.where(F.col("reason").isNull()).select(*cols)


EXTRA = {
    "clean_weekly_sales": lambda spark, base: sales.clean_weekly_sales(read_table(spark, base, "weekly_sales")),
    "daily_type_totals": lambda spark, base: ledger.daily_type_totals(read_table(spark, base, "customer_transactions")),
    "current_plan": lambda spark, base: subscriptions.current_plan(
        read_table(spark, base, "subscriptions"), read_table(spark, base, "plans")
    ),
    "valid_subscriptions": lambda spark, base: _valid(
        ingest.subscriptions_checked(read_table(spark, base, "subscriptions"), read_table(spark, base, "plans")),
        ["customer_id", "plan_id", "plan_name", "start_date", "recorded_at"],
    ),
    "valid_transactions": lambda spark, base: _valid(
        ingest.transactions_checked(read_table(spark, base, "customer_transactions")),
        ["customer_id", "txn_date", "txn_type", "txn_amount", "recorded_at"],
    ),
    "valid_node_stays": lambda spark, base: _valid(
        ingest.node_stays_checked(read_table(spark, base, "customer_nodes"), read_table(spark, base, "regions")),
        ["customer_id", "region_id", "region_name", "node_id", "start_date", "end_date", "is_open"],
    ),
}


def _held_plans(spark, base):
    """The states of months with an event, carried to the month ends up to the next one."""
    subs = read_table(spark, base, "subscriptions")
    w = Window.partitionBy("customer_id").orderBy("month_end")
    until = F.coalesce(F.date_sub(F.trunc(F.lead("month_end").over(w), "month"), 1), subs.agg(F.last_day(F.max("start_date"))).scalar())
    held = billing.month_end_states(subs).withColumn("_until", until)
    months = F.sequence(F.trunc("month_end", "month"), F.trunc("_until", "month"), F.expr("interval 1 month"))
    return held.select(F.explode(F.transform(months, F.last_day)).alias("month_end"), "customer_id", F.coalesce("plan_id", F.lit(-1)).alias("plan_id"))


EXTRA["held_plans"] = _held_plans


def _runner(name):
    return EXTRA.get(name) or RUNNERS[name]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_report_matches_reference_sql(spark, name, dataset):
    base = data_dir(dataset)
    df = _runner(name)(spark, base)
    con = duck_for(base)
    res = con.execute(reference_sql(name))
    expected_cols = [d[0] for d in res.description]
    expected = res.fetchall()
    assert df.columns == expected_cols
    assert_same_rows(spark_rows(df), expected, f"{name}@{dataset}")
