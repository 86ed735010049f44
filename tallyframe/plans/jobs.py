"""End-to-end jobs: compute a family of reports from the input tables and store each one.

Every job writes one Parquet table per report under its output folder,
replacing the previous run's tables, and returns ``(table_name, rows)`` for
the tables it wrote, counted from the stored files.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.plans import allocation, ledger, sales, subscriptions
from tallyframe.sources.tables import output_root, read_table, write_table

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("week_date", T.DateType()),
        T.StructField("week_number", T.IntegerType()),
        T.StructField("month_number", T.IntegerType()),
        T.StructField("calendar_year", T.IntegerType()),
        T.StructField("segment", T.StringType()),
        T.StructField("age_band", T.StringType()),
        T.StructField("demographic", T.StringType()),
        T.StructField("avg_transaction", T.DoubleType()),
        T.StructField("region", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("customer_type", T.StringType()),
        T.StructField("sales", T.LongType()),
        T.StructField("transactions", T.LongType()),
    ]
)


def stored_row_counts(spark: SparkSession, out_dir: str, names: list[str]) -> DataFrame:
    """``(table_name, rows)`` for each stored table, counted from its files."""
    parts = [
        spark.read.parquet(posixpath.join(out_dir, n)).agg(F.count("*").cast("bigint").alias("rows"))
        .select(F.lit(n).alias("table_name"), "rows")
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)


# Reports written at the same time; each write is its own Spark job.
CONCURRENT_WRITES = 4


def _store_reports(out_dir: str, reports: dict[str, Callable[[], DataFrame]]) -> list[str]:
    """Write each report to ``out_dir/<name>``, several jobs at once.

    The reports are independent, so submitting their jobs from a few threads
    lets the scheduler fill the cores (or executors) that one small job
    leaves idle between its stages.
    """

    def store(item: tuple[str, Callable[[], DataFrame]]) -> None:
        name, build = item
        write_table(build(), posixpath.join(out_dir, name))

    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        list(pool.map(store, reports.items()))
    return list(reports)


def store_clean_weekly_sales(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Cleanse ``raw`` into the Parquet table ``path`` and return the stored table.

    The table keeps the thirteen columns in their order inside the files (no
    partition folders), so any reader sees the same layout; Parquet row-group
    statistics still let year filters skip data.
    """
    write_table(sales.clean_weekly_sales(raw), path)
    return spark.read.schema(CLEAN_SCHEMA).parquet(path)


def sales_mart_refresh(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Store the clean weekly sales table, then every sales report computed from the stored table."""
    clean_path = posixpath.join(out_dir, "clean_weekly_sales")
    clean = store_clean_weekly_sales(spark, read_table(spark, base_dir, "weekly_sales"), clean_path)
    reports = {
        "week_day_names": lambda: sales.week_day_names(clean),
        "rows_by_year": lambda: sales.rows_by_year(clean),
        "sales_by_region_month": lambda: sales.sales_by_region_month(clean),
        "rows_by_platform": lambda: sales.rows_by_platform(clean),
        "platform_monthly_share": lambda: sales.platform_monthly_share(clean),
        "demographic_yearly_share": lambda: sales.demographic_yearly_share(clean),
        "retail_contribution_by_band": lambda: sales.retail_contribution_by_band(clean),
        "transaction_size_by_year_platform": lambda: sales.transaction_size_by_year_platform(clean),
    }
    names = ["clean_weekly_sales"] + _store_reports(out_dir, reports)
    return stored_row_counts(spark, out_dir, names)


def subscription_reports_run(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Store every subscription lifecycle report."""
    subs = read_table(spark, base_dir, "subscriptions")
    plans = read_table(spark, base_dir, "plans")
    reports = {
        "customer_journey": lambda: subscriptions.customer_journey(subs, plans),
        "customer_count": lambda: subscriptions.customer_count(subs),
        "monthly_trial_starts": lambda: subscriptions.monthly_trial_starts(subs),
        "plan_events_after_2020": lambda: subscriptions.plan_events_after(subs, plans, 2020),
        "churn_rate": lambda: subscriptions.churn_rate(subs),
        "churn_after_trial": lambda: subscriptions.churn_after_trial(subs, plans),
        "plan_after_trial": lambda: subscriptions.plan_after_trial(subs, plans),
        "plan_mix_at_2020_end": lambda: subscriptions.plan_mix_at(subs, plans, "2020-12-31"),
        "annual_plan_events_2020": lambda: subscriptions.annual_plan_events(subs, plans, "pro annual", 2020),
        "monthly_to_annual_2020": lambda: subscriptions.monthly_to_annual(subs, year=2020),
        "avg_days_trial_to_annual": lambda: subscriptions.avg_days_between(subs),
        "trial_to_annual_day_bins": lambda: subscriptions.days_between_bins(subs),
        "downgrades_2020": lambda: subscriptions.downgrades(subs, year=2020),
    }
    return stored_row_counts(spark, out_dir, _store_reports(out_dir, reports))


def bank_reports_run(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Store every node allocation and ledger report; balance growth reads the stored balances."""
    nodes = read_table(spark, base_dir, "customer_nodes")
    regions = read_table(spark, base_dir, "regions")
    txns = read_table(spark, base_dir, "customer_transactions")
    balances_path = posixpath.join(out_dir, "monthly_closing_balances")
    first = _store_reports(out_dir, {"monthly_closing_balances": lambda: ledger.monthly_closing_balances(txns)})
    reports = {
        "unique_nodes": lambda: allocation.unique_nodes(nodes),
        "nodes_per_region": lambda: allocation.nodes_per_region(nodes, regions),
        "customers_per_region": lambda: allocation.customers_per_region(nodes, regions),
        "avg_days_in_node": lambda: allocation.avg_days_in_node(nodes),
        "node_days_percentiles": lambda: allocation.node_days_percentiles(nodes, regions),
        "txn_type_totals": lambda: ledger.txn_type_totals(txns),
        "avg_deposits": lambda: ledger.avg_deposits(txns),
        "monthly_active_depositors": lambda: ledger.monthly_active_depositors(txns),
        "balance_growth_share": lambda: ledger.balance_growth_share(spark.read.parquet(balances_path)),
    }
    return stored_row_counts(spark, out_dir, first + _store_reports(out_dir, reports))


def clean_weekly_sales_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Store the clean weekly sales table alone and return it."""
    return store_clean_weekly_sales(
        spark, read_table(spark, base_dir, "weekly_sales"), posixpath.join(out_dir, "clean_weekly_sales")
    )


def run_sales_mart_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_mart_refresh(spark, base_dir, posixpath.join(output_root(spark), "sales_mart_refresh"))


def run_subscription_reports_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return subscription_reports_run(spark, base_dir, posixpath.join(output_root(spark), "subscription_reports"))


def run_bank_reports_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return bank_reports_run(spark, base_dir, posixpath.join(output_root(spark), "bank_reports"))


def run_clean_weekly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_weekly_sales_job(spark, base_dir, posixpath.join(output_root(spark), "clean_weekly_sales"))
