"""Node allocation reports: how customers are spread over regions and nodes, and for how long.

Input ``customer_nodes`` holds one row per stay of a customer on a node
(``end_date`` 9999-12-31 marks the open, current stay) and ``regions`` names
the regions.  A node id is a label within a region, so the same id in two
regions is two nodes physically but one id in the id counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.balances import mean_of_groups
from tallyframe.operators.dims import join_dimension
from tallyframe.operators.events import event_sequence
from tallyframe.operators.intervals import OPEN_END, interval_dwell, overlapping_pairs
from tallyframe.operators.percentiles import approx_percentiles, rank_percentiles
from tallyframe.sources.tables import read_table


def unique_nodes(nodes: DataFrame) -> DataFrame:
    """Distinct node ids over all stays."""
    return nodes.agg(F.count_distinct("node_id").cast("bigint").alias("unique_nodes"))


def nodes_per_region(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct node ids per region name; unknown region ids drop out."""
    return (
        join_dimension(nodes.select("region_id", "node_id"), regions, "region_id")
        .groupBy("region_name")
        .agg(F.count_distinct("node_id").cast("bigint").alias("nodes"))
    )


def customers_per_region(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct customers ever allocated to each region (open stays included)."""
    return (
        join_dimension(nodes.select("region_id", "customer_id"), regions, "region_id")
        .groupBy("region_name")
        .agg(F.count_distinct("customer_id").cast("bigint").alias("unique_customers"))
    )


def avg_days_in_node(nodes: DataFrame) -> DataFrame:
    """Mean (0 dp) over (customer, node) of the total days of closed stays."""
    closed = nodes.where(F.col("end_date").isNotNull() & (F.col("end_date") != F.lit(OPEN_END).cast("date")))
    days = F.sum(F.datediff(F.col("end_date"), F.col("start_date")))
    return mean_of_groups(closed, ["customer_id", "node_id"], [("average_days_in_node", days, 0, 1)])


def _region_totals(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    named = join_dimension(
        nodes.select("region_id", "customer_id", "node_id", "start_date", "end_date"), regions, "region_id"
    )
    return interval_dwell(named, ["region_name", "customer_id", "node_id"])


def node_days_percentiles(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Median, 80th and 95th percentile of the (customer, node) day totals per region, by rank rule."""
    return rank_percentiles(_region_totals(nodes, regions), ["region_name"], "total_days").select(
        "region_name", "metric", F.col("value").cast("bigint").alias("value")
    )


def approx_node_days_percentiles(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """The same three points per region from a quantile sketch (rank error at most n/10000)."""
    return approx_percentiles(_region_totals(nodes, regions), ["region_name"], "total_days").select(
        "region_name", "metric", F.col("value").cast("bigint").alias("value")
    )


def node_occupancy_at(nodes: DataFrame, as_of: str = "2020-06-30") -> DataFrame:
    """Distinct customers per (region_id, node_id) with a stay covering ``as_of``; NULL ends do not cover."""
    day = F.lit(dt.date.fromisoformat(as_of))
    covering = nodes.where((F.col("start_date") <= day) & (F.col("end_date") >= day))
    return covering.groupBy("region_id", "node_id").agg(
        F.count_distinct("customer_id").cast("bigint").alias("customers")
    )


def node_reallocation_counts(nodes: DataFrame) -> DataFrame:
    """Per customer: distinct stays, moves to a different (region, node), and first start."""
    stays = nodes.select("customer_id", "region_id", "node_id", "start_date").distinct()
    seq = event_sequence(
        stays.withColumn("_tie", F.struct("region_id", "node_id")), "customer_id", "start_date", "_tie"
    )
    return seq.groupBy("customer_id").agg(
        F.count("*").cast("bigint").alias("stays"),
        F.count_if(F.col("next__tie").isNotNull() & (F.col("next__tie") != F.col("_tie")))
        .cast("bigint")
        .alias("reallocations"),
        F.min("start_date").alias("first_start"),
    )


def node_transfer_matrix(nodes: DataFrame) -> DataFrame:
    """Moves between (region, node) slots: consecutive distinct stays of a customer in different slots.

    Stays are ordered as in :func:`node_reallocation_counts`.  One row per
    (from slot, to slot) that occurs: ``moves`` and distinct ``customers``.
    """
    stays = nodes.select("customer_id", "region_id", "node_id", "start_date").distinct()
    seq = event_sequence(
        stays.withColumn("_slot", F.struct("region_id", "node_id")), "customer_id", "start_date", "_slot"
    )
    moved = seq.where(F.col("next__slot").isNotNull() & (F.col("next__slot") != F.col("_slot")))
    return moved.groupBy(
        F.col("region_id").alias("from_region_id"),
        F.col("node_id").alias("from_node_id"),
        F.col("next__slot.region_id").alias("to_region_id"),
        F.col("next__slot.node_id").alias("to_node_id"),
    ).agg(
        F.count("*").cast("bigint").alias("moves"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
    )


def overlapping_node_stays(nodes: DataFrame) -> DataFrame:
    """Customers whose distinct stays overlap in time, with the number of overlapping pairs."""
    stays = (
        nodes.distinct()
        .withColumn("end_date", F.coalesce(F.col("end_date"), F.lit(dt.date.fromisoformat(OPEN_END))))
        .where(F.col("end_date") >= F.col("start_date"))
    )
    pairs = overlapping_pairs(stays, "customer_id")
    return pairs.where(F.col("overlapping_pairs") > 0).select("customer_id", "overlapping_pairs")


def _nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "customer_nodes")


def _regions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "regions")


def run_unique_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return unique_nodes(_nodes(spark, base_dir))


def run_nodes_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return nodes_per_region(_nodes(spark, base_dir), _regions(spark, base_dir))


def run_customers_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers_per_region(_nodes(spark, base_dir), _regions(spark, base_dir))


def run_avg_days_in_node(spark: SparkSession, base_dir: str) -> DataFrame:
    return avg_days_in_node(_nodes(spark, base_dir))


def run_node_days_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return node_days_percentiles(_nodes(spark, base_dir), _regions(spark, base_dir))


def run_approx_node_days_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_node_days_percentiles(_nodes(spark, base_dir), _regions(spark, base_dir))


def run_node_occupancy_at_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return node_occupancy_at(_nodes(spark, base_dir))


def run_node_reallocation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return node_reallocation_counts(_nodes(spark, base_dir))


def run_node_transfer_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return node_transfer_matrix(_nodes(spark, base_dir))


def run_overlapping_node_stays(spark: SparkSession, base_dir: str) -> DataFrame:
    return overlapping_node_stays(_nodes(spark, base_dir))
