"""Validating loads: read a raw table with its declared schema, store the valid rows
(double deliveries dropped) and quarantine the rest with a reason.

Each job writes two tables under ``out_dir`` - ``valid`` and ``quarantine`` -
replacing what an earlier run stored, and returns the stored valid rows.
Every input row lands in exactly one of them (repeated rows counted once).
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.ledger import KNOWN_TYPES, normalized_type
from tallyframe.operators.dims import join_dimension
from tallyframe.operators.intervals import OPEN_END
from tallyframe.operators.parts import task_count
from tallyframe.sources.tables import output_root, read_table, write_table


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, NULL when all pass."""
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def _distinct(rows: DataFrame) -> DataFrame:
    """Each row once. Few rows are delivered twice, so tasks do not look for copies before equal rows have met."""
    return rows.repartition(task_count(rows), *rows.columns).distinct()


def _store(spark: SparkSession, checked: DataFrame, valid_cols: list[str], out_dir: str) -> DataFrame:
    valid = checked.where(F.col("reason").isNull()).select(*valid_cols)
    quarantine = checked.where(F.col("reason").isNotNull())
    valid_path = posixpath.join(out_dir, "valid")
    write_table(valid, valid_path)
    write_table(quarantine.hint("rebalance"), posixpath.join(out_dir, "quarantine"))
    return spark.read.parquet(valid_path)


def subscriptions_checked(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Distinct subscription rows with ``plan_name`` and a ``reason`` (NULL when valid)."""
    rows = _distinct(subs.select("customer_id", "plan_id", "start_date", "recorded_at"))
    named = join_dimension(rows, plans.select("plan_id", "plan_name"), "plan_id", "left")
    reason = _first_reason(
        [
            (F.col("plan_id").isNull(), "missing plan"),
            (F.col("start_date").isNull(), "missing date"),
            (F.col("plan_name").isNull(), "unknown plan"),
            (F.col("customer_id").isNull(), "missing customer"),
        ]
    )
    return named.withColumn("reason", reason)


def transactions_checked(txns: DataFrame) -> DataFrame:
    """Distinct ledger rows with the type in lower case and a ``reason`` (NULL when valid)."""
    rows = _distinct(txns.select("customer_id", "txn_date", "txn_type", "txn_amount", "recorded_at"))
    reason = _first_reason(
        [
            (F.col("txn_date").isNull(), "missing date"),
            (F.col("txn_amount").isNull(), "missing amount"),
            (F.col("txn_amount") < 0, "negative amount"),
            (~F.coalesce(normalized_type("txn_type").isin(*KNOWN_TYPES), F.lit(False)), "unknown type"),
        ]
    )
    return rows.withColumn("reason", reason).withColumn(
        "txn_type", F.when(F.col("reason").isNull(), normalized_type("txn_type")).otherwise(F.col("txn_type"))
    )


def node_stays_checked(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct stays with ``region_name``, ``is_open`` and a ``reason`` (NULL when valid)."""
    rows = _distinct(nodes.select("customer_id", "region_id", "node_id", "start_date", "end_date"))
    named = join_dimension(rows, regions, "region_id", "left")
    reason = _first_reason(
        [
            (F.col("region_name").isNull(), "unknown region"),
            (F.col("end_date").isNull(), "missing end"),
            (F.col("end_date") < F.col("start_date"), "end before start"),
        ]
    )
    is_open = F.col("end_date") == F.lit(OPEN_END).cast("date")
    return named.withColumn("is_open", is_open).withColumn("reason", reason)


def subscription_ingest(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    checked = subscriptions_checked(read_table(spark, base_dir, "subscriptions"), read_table(spark, base_dir, "plans"))
    cols = ["customer_id", "plan_id", "plan_name", "start_date", "recorded_at"]
    return _store(spark, checked, cols, out_dir)


def transactions_ingest(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    checked = transactions_checked(read_table(spark, base_dir, "customer_transactions"))
    cols = ["customer_id", "txn_date", "txn_type", "txn_amount", "recorded_at"]
    return _store(spark, checked, cols, out_dir)


def node_stays_ingest(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    checked = node_stays_checked(read_table(spark, base_dir, "customer_nodes"), read_table(spark, base_dir, "regions"))
    cols = ["customer_id", "region_id", "region_name", "node_id", "start_date", "end_date", "is_open"]
    return _store(spark, checked, cols, out_dir)


def run_subscription_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return subscription_ingest(spark, base_dir, posixpath.join(output_root(spark), "subscription_ingest"))


def run_transactions_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return transactions_ingest(spark, base_dir, posixpath.join(output_root(spark), "transactions_ingest"))


def run_node_stays_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return node_stays_ingest(spark, base_dir, posixpath.join(output_root(spark), "node_stays_ingest"))
