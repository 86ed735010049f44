"""Recurring revenue from the subscription log: payments due, revenue and its movements, retention.

Inputs: ``subscriptions`` and ``plans`` as in the subscription reports. The plan that a customer
holds at a month end is that of their latest start by then, ties by highest plan id.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.calendar import month_key
from tallyframe.functions.exact import exact_ratio, half_away_quotient
from tallyframe.operators.dims import join_dimension
from tallyframe.operators.events import latest_per_key
from tallyframe.plans.subscriptions import BASIC_MONTHLY, PRO_ANNUAL, PRO_MONTHLY, plan_intervals
from tallyframe.sources.tables import output_root, read_table, write_table

PAID_PLANS = (BASIC_MONTHLY, PRO_MONTHLY, PRO_ANNUAL)


def _months_paid(plan_id: Column) -> Column:
    """Months that one payment covers."""
    return F.when(plan_id == PRO_ANNUAL, 12).otherwise(1)


def customer_payments(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Every payment due: on the start day of a paid plan and then monthly, or yearly for the annual plan.

    A plan is charged until the day before the customer's next event, the last one through the
    log's latest start. Charge days count whole months from the start day, so a plan
    started on the 31st is charged on the last day of shorter months and on the 31st again after them.
    """
    priced = plans.where(F.col("price") > 0)
    spans = join_dimension(plan_intervals(subs), priced, "plan_id")
    stop = F.coalesce("end_date", F.date_add(subs.agg(F.max("start_date")).scalar(), 1))
    spans = spans.withColumn("_stop", stop).where(F.col("start_date") < F.col("_stop"))
    months = 12 * (F.year("_stop") - F.year("start_date")) + F.month("_stop") - F.month("start_date")
    due = spans.withColumn("_n", F.explode(F.sequence(F.lit(0), months, _months_paid(F.col("plan_id")))))
    due = due.withColumn("payment_date", F.add_months("start_date", F.col("_n"))).where(F.col("payment_date") < F.col("_stop"))
    number = F.row_number().over(Window.partitionBy("customer_id").orderBy("payment_date"))
    return due.select("customer_id", "payment_date", number.alias("payment_number"), "plan_id", "plan_name", F.col("price").alias("amount"))


def month_end_states(subs: DataFrame) -> DataFrame:
    """``customer_id, month_end, plan_id``: the plan held at the end of each month with an event; it holds until the next row."""
    dated = subs.where(F.col("start_date").isNotNull()).withColumn("month_end", F.last_day("start_date"))
    return latest_per_key(dated, ["customer_id", "month_end"], ["start_date", "plan_id"], []).drop("start_date")


def _month_ends(subs: DataFrame) -> Column:
    """All month ends from the log's first start to its last, as an array; NULL for a log without dates."""
    first, last = F.trunc(F.min("start_date"), "month"), F.trunc(F.max("start_date"), "month")
    months = F.when(F.count("start_date") > 0, F.sequence(first, last, F.expr("interval 1 month")))
    return subs.agg(F.transform(months, F.last_day)).scalar()


def _with_changes(states: DataFrame, values: list[str]) -> DataFrame:
    """``states`` with ``previous_<value>`` from the customer's row before, 0 on the first."""
    w = Window.partitionBy("customer_id").orderBy("month_end")
    for value in values:
        states = states.withColumn(f"previous_{value}", F.coalesce(F.lag(value).over(w), F.lit(0)))
    return states


def _twelfths(plans: DataFrame) -> DataFrame:
    """Plans with a price, and the cents they bring in twelve months: a whole number also for the annual plan."""
    return plans.where(F.col("price").isNotNull()).withColumn(
        "cents", (F.col("price") * 100 * 12 / _months_paid(F.col("plan_id"))).cast("bigint")
    )


def _money(twelfths: Column) -> Column:
    """A sum of :func:`_twelfths` cents as an amount a month, rounded once, halves away from zero."""
    return (half_away_quotient(twelfths, F.lit(12)) / 100).cast("decimal(18,2)")


def plan_revenue_by_month(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Customers and recurring revenue a month of each plan at every month end; an annual plan brings a twelfth of its price.

    A customer adds +1 to a plan in the month from which they hold it and -1 in the month from which they do
    not; running sums over the (plan, month) grid give the customers at every month end.
    """
    named = join_dimension(month_end_states(subs), _twelfths(plans), "plan_id", "left")
    w = Window.partitionBy("customer_id").orderBy("month_end")
    named = named.select("month_end", F.struct("plan_name", "cents").alias("_now"), F.lag(F.struct("plan_name", "cents")).over(w).alias("_was"))
    changes = F.array(F.struct(F.col("_now").alias("plan"), F.lit(1).alias("n")), F.struct(F.col("_was").alias("plan"), F.lit(-1).alias("n")))
    deltas = named.select("month_end", F.explode(changes).alias("_c")).where(F.col("_c.plan.plan_name").isNotNull())
    deltas = deltas.groupBy("month_end", F.col("_c.plan.plan_name").alias("plan_name")).agg(
        F.sum("_c.n").alias("_customers"), F.sum(F.col("_c.n") * F.col("_c.plan.cents").cast("decimal(38,0)")).alias("_cents")
    )
    grid = deltas.select("plan_name").distinct().select("plan_name", F.explode(_month_ends(subs)).alias("month_end"))
    run = Window.partitionBy("plan_name").orderBy("month_end")
    held = grid.join(deltas, ["plan_name", "month_end"], "left")
    return (
        held.withColumn("customer_count", F.sum(F.coalesce("_customers", F.lit(0))).over(run))
        .withColumn("_total", F.sum(F.coalesce("_cents", F.lit(0))).over(run))
        .where("customer_count > 0")
        .select("month_end", "plan_name", "customer_count", _money(F.col("_total")).alias("monthly_revenue"))
    )


def revenue_movements_by_month(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Why recurring revenue changed from one month end to the next: customers and amount per kind of movement.

    Customers are ``new`` when they bring revenue for the first time, ``returning`` when they had stopped,
    else ``expansion``, ``contraction`` or ``lost``. Only months with an event can change anything, so no
    row is made for the others.
    """
    states = join_dimension(month_end_states(subs), _twelfths(plans), "plan_id", "left")
    states = states.select("customer_id", "month_end", F.coalesce("cents", F.lit(0)).alias("cents"))
    before = Window.partitionBy("customer_id").orderBy("month_end").rowsBetween(Window.unboundedPreceding, -1)
    moves = _with_changes(states, ["cents"]).withColumn("_most", F.coalesce(F.max("cents").over(before), F.lit(0)))
    now, was = F.col("cents"), F.col("previous_cents")
    movement = (
        F.when((was == 0) & (F.col("_most") == 0), "new")
        .when(was == 0, "returning")
        .when(now == 0, "lost")
        .when(now > was, "expansion")
        .otherwise("contraction")
    )
    return (
        moves.where(now != was)
        .groupBy("month_end", movement.alias("movement"))
        .agg(F.count("*").alias("customers"), _money(F.sum((now - was).cast("decimal(38,0)"))).alias("revenue_change"))
    )


def subscriber_retention_by_cohort(subs: DataFrame) -> DataFrame:
    """Of the customers who first paid in a month, how many hold a paid plan at each month end since.

    The work grows with the events: customers enter and leave the count of their cohort in the
    months in which their state changes, and a running sum over the months gives the table.
    """
    paid = F.col("plan_id").isin(*PAID_PLANS)
    first = subs.where(paid & F.col("start_date").isNotNull()).groupBy("customer_id").agg(F.last_day(F.min("start_date")).alias("cohort"))
    states = month_end_states(subs).withColumn("paying", F.coalesce(paid, F.lit(False)).cast("int"))
    moves = _with_changes(states, ["paying"]).withColumn("_change", F.col("paying") - F.col("previous_paying"))
    changes = moves.where("_change <> 0").join(first, "customer_id").groupBy("cohort", "month_end").agg(F.sum("_change").alias("_change"))
    cohorts = first.groupBy("cohort").agg(F.count("*").alias("cohort_customers"))
    since = cohorts.withColumn("month_end", F.explode(_month_ends(subs))).where(F.col("month_end") >= F.col("cohort"))
    table = since.join(changes, ["cohort", "month_end"], "left")
    run = Window.partitionBy("cohort").orderBy("month_end")
    age = 12 * (F.year("month_end") - F.year("cohort")) + F.month("month_end") - F.month("cohort")
    table = table.withColumn("paying_customers", F.sum(F.coalesce("_change", F.lit(0))).over(run))
    return table.select(
        month_key("cohort").alias("cohort_month"),
        age.alias("months_since"),
        "cohort_customers",
        "paying_customers",
        exact_ratio("paying_customers", "cohort_customers", 1, 100).alias("retention_percentage"),
    )


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "subscriptions"), read_table(spark, base_dir, "plans")


def run_customer_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the payments as a table and return it."""
    path = posixpath.join(output_root(spark), "customer_payments")
    write_table(customer_payments(*_inputs(spark, base_dir)), path)
    return spark.read.parquet(path)


def run_plan_revenue_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan_revenue_by_month(*_inputs(spark, base_dir))


def run_revenue_movements_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_movements_by_month(*_inputs(spark, base_dir))


def run_subscriber_retention_by_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    return subscriber_retention_by_cohort(_inputs(spark, base_dir)[0])
