"""Stored-table jobs: row counts, reruns replacing outputs, and ingest splitting every row once."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tallyframe.plans import jobs, sales, subscriptions
from tallyframe.sources import ingest
from tallyframe.sources.tables import read_table

from .compare import assert_same_rows, spark_rows
from .conftest import data_dir


def test_sales_mart_refresh_stores_every_report_and_reruns(spark, scratch_dir):
    base = data_dir("odd")
    out = os.path.join(scratch_dir, "mart")
    first = {r.table_name: r.rows for r in jobs.sales_mart_refresh(spark, base, out).collect()}
    raw = read_table(spark, base, "weekly_sales")
    clean = sales.clean_weekly_sales(raw)
    assert first["clean_weekly_sales"] == raw.count()
    assert first["platform_monthly_share"] == sales.platform_monthly_share(clean).count()
    assert first["retail_contribution_by_band"] == sales.retail_contribution_by_band(clean).count()
    assert len(first) == 9
    stored = spark.read.parquet(os.path.join(out, "demographic_yearly_share"))
    assert_same_rows(spark_rows(stored.select(*sales.demographic_yearly_share(clean).columns)),
                     spark_rows(sales.demographic_yearly_share(clean)), "stored report")
    second = {r.table_name: r.rows for r in jobs.sales_mart_refresh(spark, base, out).collect()}
    assert second == first  # a rerun replaces, it does not append


def test_subscription_and_bank_jobs(spark, scratch_dir):
    base = data_dir("odd")
    subs_out = {r.table_name: r.rows for r in jobs.subscription_reports_run(spark, base, os.path.join(scratch_dir, "s")).collect()}
    assert len(subs_out) == 13
    subs = read_table(spark, base, "subscriptions")
    plans = read_table(spark, base, "plans")
    assert subs_out["downgrades_2020"] == subscriptions.downgrades(subs).count()
    assert subs_out["customer_journey"] == subscriptions.customer_journey(subs, plans).count()
    bank_out = {r.table_name: r.rows for r in jobs.bank_reports_run(spark, base, os.path.join(scratch_dir, "b")).collect()}
    assert len(bank_out) == 10 and bank_out["balance_growth_share"] == 1


def test_ingest_puts_each_distinct_row_in_exactly_one_output(spark, scratch_dir):
    base = data_dir("odd")
    cases = [
        (ingest.subscription_ingest, "subscriptions", ["customer_id", "plan_id", "start_date", "recorded_at"]),
        (ingest.transactions_ingest, "customer_transactions", ["customer_id", "txn_date", "txn_amount", "recorded_at"]),
        (ingest.node_stays_ingest, "customer_nodes", ["customer_id", "region_id", "node_id", "start_date", "end_date"]),
    ]
    for job, table, key in cases:
        out = os.path.join(scratch_dir, table)
        valid = job(spark, base, out)
        quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
        raw = read_table(spark, base, table)
        n_valid = valid.count()
        assert n_valid + quarantine.count() == raw.distinct().count(), table
        assert quarantine.where(F.col("reason").isNull()).count() == 0
        again = job(spark, base, out)
        assert again.count() == n_valid
    reasons = {r.reason for r in spark.read.parquet(os.path.join(scratch_dir, "customer_transactions", "quarantine")).select("reason").distinct().collect()}
    assert reasons <= {"missing date", "missing amount", "negative amount", "unknown type"}
    valid_types = {r.txn_type for r in spark.read.parquet(os.path.join(scratch_dir, "customer_transactions", "valid")).select("txn_type").distinct().collect()}
    assert valid_types == {"deposit", "purchase", "withdrawal"}
