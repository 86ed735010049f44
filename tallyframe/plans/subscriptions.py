"""Subscription lifecycle reports over the plan-event log.

Inputs: ``subscriptions`` (customer_id, plan_id, start_date, recorded_at), one
row per plan a customer starts, and the ``plans`` dimension.  Plan ids: 0
trial, 1 basic monthly, 2 pro monthly, 3 pro annual, 4 churn.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.calendar import month_key
from tallyframe.functions.exact import exact_ratio
from tallyframe.operators.dims import join_dimension
from tallyframe.operators.events import (
    earliest_per_key,
    event_sequence,
    latest_per_key,
    nth_event,
    state_as_of,
)
from tallyframe.operators.intervals import months_covered
from tallyframe.operators.pairs import ordered_pairs, pair_gap_histogram, pair_gap_totals
from tallyframe.operators.shares import cohort_percent, cohort_share
from tallyframe.sources.tables import read_table

# Log2 of the register count of distinct-count sketches.
HLL_LG_K = 16
# Plan ids of the event log.
TRIAL, BASIC_MONTHLY, PRO_MONTHLY, PRO_ANNUAL, CHURN = 0, 1, 2, 3, 4


def _in_year(c: str, year: int) -> Column:
    """Half-open date range for one calendar year; Parquet can skip row groups on it."""
    return (F.col(c) >= F.lit(dt.date(year, 1, 1))) & (F.col(c) < F.lit(dt.date(year + 1, 1, 1)))


def _known_events(subs: DataFrame) -> DataFrame:
    return subs.where(F.col("plan_id").isNotNull() & F.col("start_date").isNotNull())


def _distinct_customers(df: DataFrame) -> Column:
    """Number of distinct customers of ``df`` as a scalar subquery."""
    return df.agg(F.count_distinct("customer_id")).scalar()


def customer_journey(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Every plan event with the plan's name and price; unknown or NULL plans drop out."""
    joined = join_dimension(subs.select("customer_id", "plan_id", "start_date"), plans, "plan_id")
    return joined.select("customer_id", "plan_name", "price", "start_date")


def customer_count(subs: DataFrame) -> DataFrame:
    """Distinct customers in the log, whatever their rows hold."""
    return subs.agg(F.count_distinct("customer_id").cast("bigint").alias("customer_count"))


def monthly_trial_starts(subs: DataFrame, plan_id: int = TRIAL) -> DataFrame:
    """Trial rows per month of start (``YYYY-MM-01``); repeated rows count; NULL dates form month NULL."""
    return (
        subs.where(F.col("plan_id") == plan_id)
        .groupBy(month_key("start_date").alias("month"))
        .agg(F.count("*").cast("bigint").alias("trial_starts"))
    )


def plan_events_after(subs: DataFrame, plans: DataFrame, year: int = 2020) -> DataFrame:
    """Events dated after ``year``, per plan name."""
    later = subs.where(F.col("start_date") >= F.lit(dt.date(year + 1, 1, 1))).select("plan_id")
    return (
        join_dimension(later, plans, "plan_id")
        .groupBy("plan_name")
        .agg(F.count("*").cast("bigint").alias("count_of_events"))
    )


def churn_rate(subs: DataFrame, churn_plan_id: int = CHURN) -> DataFrame:
    """All customers and the percent (1 dp) that ever churned."""
    agg = subs.agg(
        F.count_distinct("customer_id").cast("bigint").alias("customer_count"),
        F.count_distinct(F.when(F.col("plan_id") == churn_plan_id, F.col("customer_id"))).alias("_churned"),
    )
    return agg.select(
        "customer_count",
        cohort_percent(F.col("_churned"), F.col("customer_count"), 1).alias("churned_customers_percent"),
    )


def _second_events(subs: DataFrame, plans: DataFrame, n: int = 2) -> DataFrame:
    """Each customer's n-th matched event: by start_date (NULL first), ties by plan_id."""
    matched = join_dimension(subs.select("customer_id", "plan_id", "start_date"), plans, "plan_id")
    order = [F.col("start_date").asc_nulls_first(), F.col("plan_id").asc()]
    return nth_event(matched, "customer_id", order, n), matched


def churn_after_trial(subs: DataFrame, plans: DataFrame, plan_name: str = "churn") -> DataFrame:
    """Customers whose second event is churn, and their percent (0 dp) of all customers."""
    second, _ = _second_events(subs, plans)
    population = _distinct_customers(subs)
    counted = second.agg(
        F.count_if(F.col("plan_name") == plan_name).cast("bigint").alias("churned_after_trial_customers")
    )
    return counted.withColumn("_pop", population).select(
        "churned_after_trial_customers",
        cohort_percent(F.col("churned_after_trial_customers"), F.col("_pop"), 0).alias("percent_churn_after_trial"),
    )


def plan_after_trial(subs: DataFrame, plans: DataFrame, n: int = 2) -> DataFrame:
    """Customers per plan of their second event, as a percent (1 dp) of customers with matched events."""
    second, matched = _second_events(subs, plans, n)
    return cohort_share(second, matched, "customer_id", ["plan_name"], "customer_count", "customer_percent")


def plan_mix_at(subs: DataFrame, plans: DataFrame, as_of: str = "2020-12-31") -> DataFrame:
    """Plan of each customer at ``as_of`` (latest start, ties highest plan), counted per plan."""
    cutoff = F.lit(dt.date.fromisoformat(as_of))
    kept = subs.where(F.col("start_date") <= cutoff).select("customer_id", "plan_id", "start_date")
    current = state_as_of(kept, "customer_id", "start_date", "plan_id", cutoff, [])
    named = join_dimension(current.select("customer_id", "plan_id"), plans, "plan_id")
    return cohort_share(named, kept, "customer_id", ["plan_name"], "customer_count", "percent_of_customers")


def annual_plan_events(
    subs: DataFrame, plans: DataFrame, plan_name: str = "pro annual", year: int = 2020
) -> DataFrame:
    """Rows of the named plan starting in ``year`` (rows, not customers)."""
    annual = plans.where(F.col("plan_name") == plan_name).select("plan_id")
    rows = subs.where(_in_year("start_date", year)).select("plan_id")
    return join_dimension(rows, annual, "plan_id").agg(
        F.count("*").cast("bigint").alias("annual_upgrade_customers")
    )


def monthly_to_annual(
    subs: DataFrame, from_ids: tuple[int, ...] = (BASIC_MONTHLY, PRO_MONTHLY), to_id: int = PRO_ANNUAL, year: int = 2020
) -> DataFrame:
    """Customers with an annual start in ``year`` after a strictly earlier monthly plan.

    One aggregate per customer (earliest monthly start, latest annual start in
    the year) answers the existence question without a join.
    """
    per_customer = subs.groupBy("customer_id").agg(
        F.min(F.when(F.col("plan_id").isin(*from_ids), F.col("start_date"))).alias("_first_monthly"),
        F.max(F.when((F.col("plan_id") == to_id) & _in_year("start_date", year), F.col("start_date"))).alias(
            "_last_annual"
        ),
    )
    return per_customer.agg(
        F.count_if(F.col("_first_monthly") < F.col("_last_annual")).cast("bigint").alias("annual_upgrade_customers")
    )


def avg_days_between(subs: DataFrame, from_id: int = TRIAL, to_id: int = PRO_ANNUAL) -> DataFrame:
    """Mean day gap (0 dp) over every (trial, annual) pair of a customer; order not checked."""
    totals = pair_gap_totals(
        subs, "customer_id", "start_date", F.col("plan_id") == from_id, F.col("plan_id") == to_id
    )
    return totals.select(
        exact_ratio(F.col("gap_sum"), F.col("pairs"), 0).alias("average_days_from_trial_to_annual")
    )


def days_between_bins(
    subs: DataFrame, from_id: int = TRIAL, to_id: int = PRO_ANNUAL, width: int = 30, bins: int = 12
) -> DataFrame:
    """The same pairs counted in upper-inclusive ``width``-day bins; over the last bin or undated is NULL."""
    hist = pair_gap_histogram(
        subs, "customer_id", "start_date", F.col("plan_id") == from_id, F.col("plan_id") == to_id, width, bins
    )
    return hist.select("bin", F.col("pairs").alias("customer_count"))


def downgrades(
    subs: DataFrame, from_id: int = PRO_MONTHLY, to_id: int = BASIC_MONTHLY, year: int = 2020
) -> DataFrame:
    """Every (pro monthly, later basic monthly) pair of a customer whose basic start is in ``year``."""
    pairs = ordered_pairs(
        subs.select("customer_id", "plan_id", "start_date"),
        "customer_id",
        "start_date",
        F.col("plan_id") == from_id,
        F.col("plan_id") == to_id,
        _in_year("start_date", year),
    )
    return pairs.select(
        "customer_id",
        F.col("from_time").alias("pro_monthly_start"),
        F.col("to_time").alias("basic_monthly_start"),
    )


def plan_intervals(subs: DataFrame) -> DataFrame:
    """Each customer's distinct events as consecutive intervals; end is the next start (exclusive)."""
    events = _known_events(subs).select("customer_id", "plan_id", "start_date").distinct()
    seq = event_sequence(events, "customer_id", "start_date", "plan_id")
    return seq.select(
        "customer_id",
        F.col("seq").cast("int").alias("seq"),
        "plan_id",
        "start_date",
        F.col("next_start_date").alias("end_date"),
    )


def monthly_plan_mix(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Plan mix at every month end from the first to the last start month.

    A customer's state on a day is the highest plan id started that day, and
    it holds until their next event day.  Each state interval adds +1 to its
    plan at the first month end it covers and -1 after the last one, so the
    count at month end M is a running sum over a (plan x month) grid: the
    work is linear in the events rather than customers x months.
    """
    dated = subs.where(F.col("start_date").isNotNull()).select("customer_id", "plan_id", "start_date")
    bounds = dated.agg(
        F.last_day(F.min("start_date")).alias("first_m"), F.last_day(F.max("start_date")).alias("last_m")
    )
    last_m = bounds.select("last_m").scalar()

    daily = dated.groupBy("customer_id", "start_date").agg(F.max("plan_id").alias("plan_id"))
    w = Window.partitionBy("customer_id").orderBy("start_date")
    spans = (
        daily.withColumn("_next", F.lead("start_date").over(w))
        .withColumn("_last_m", last_m)
        .select(
            "plan_id",
            "_last_m",
            months_covered(F.col("start_date"), F.coalesce(F.date_sub(F.col("_next"), 1), F.col("_last_m"))).alias("_ms"),
        )
        .where((F.size("_ms") > 0) & F.col("plan_id").isNotNull())
    )
    opened = spans.select("plan_id", F.last_day(F.col("_ms")[0]).alias("month_end"), F.lit(1).alias("_d"))
    closed = spans.select(
        "plan_id",
        "_last_m",
        F.last_day(F.add_months(F.element_at("_ms", -1), 1)).alias("month_end"),
        F.lit(-1).alias("_d"),
    ).where(F.col("month_end") <= F.col("_last_m")).drop("_last_m")
    deltas = opened.unionByName(closed).groupBy("plan_id", "month_end").agg(F.sum("_d").alias("_d"))

    months = F.sequence(F.trunc("first_m", "month"), F.trunc("last_m", "month"), F.expr("interval 1 month"))
    month_grid = bounds.select(F.explode(months).alias("_m")).select(F.last_day("_m").alias("month_end"))
    # Every plan that occurs, on every month end: a few dozen rows per plan.
    grid = (
        deltas.select("plan_id")
        .distinct()
        .withColumn("first_m", bounds.select("first_m").scalar())
        .withColumn("last_m", last_m)
        .select("plan_id", F.explode(months).alias("_m"))
        .select("plan_id", F.last_day("_m").alias("month_end"))
    )
    w_plan = Window.partitionBy("plan_id").orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    counts = (
        grid.join(deltas, ["plan_id", "month_end"], "left")
        .withColumn("customer_count", F.sum(F.coalesce("_d", F.lit(0))).over(w_plan).cast("bigint"))
        .where(F.col("customer_count") > 0)
    )

    firsts = dated.groupBy("customer_id").agg(F.last_day(F.min("start_date")).alias("month_end"))
    new_per_month = firsts.groupBy("month_end").agg(F.count("*").alias("_new"))
    w_month = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    seen = month_grid.join(new_per_month, "month_end", "left").select(
        "month_end", F.sum(F.coalesce("_new", F.lit(0))).over(w_month).alias("_seen")
    )
    named = join_dimension(counts.select("plan_id", "month_end", "customer_count"), plans, "plan_id")
    return named.join(seen, "month_end").select(
        "month_end",
        "plan_name",
        "customer_count",
        cohort_percent(F.col("customer_count"), F.col("_seen"), 1).alias("percent_of_customers"),
    )


def plan_transition_counts(subs: DataFrame) -> DataFrame:
    """Moves between consecutive distinct events: transitions and distinct customers per (from, to)."""
    events = _known_events(subs).select("customer_id", "plan_id", "start_date").distinct()
    seq = event_sequence(events, "customer_id", "start_date", "plan_id")
    return (
        seq.where(F.col("next_start_date").isNotNull())
        .groupBy(F.col("plan_id").alias("from_plan_id"), F.col("next_plan_id").alias("to_plan_id"))
        .agg(
            F.count("*").cast("bigint").alias("transitions"),
            F.count_distinct("customer_id").cast("bigint").alias("customers"),
        )
    )


def churn_events_by_month(subs: DataFrame, churn_plan_id: int = CHURN) -> DataFrame:
    """Churn rows and distinct churning customers per month of start."""
    return (
        subs.where(F.col("plan_id") == churn_plan_id)
        .groupBy(month_key("start_date").alias("month"))
        .agg(
            F.count("*").cast("bigint").alias("churn_events"),
            F.count_distinct("customer_id").cast("bigint").alias("churned_customers"),
        )
    )


def trial_cohort_conversion(subs: DataFrame, trial_id: int = TRIAL) -> DataFrame:
    """Per monthly trial cohort, the plan each customer took next, counted and as a cohort percent.

    The trial date is a per-customer aggregate joined back to the customer's
    per-day first plans; adaptive execution splits a customer with very many
    days across tasks in that join.
    """
    known = _known_events(subs)
    trials = known.where(F.col("plan_id") == trial_id).groupBy("customer_id").agg(
        F.min("start_date").alias("trial_date")
    )
    daily = known.groupBy("customer_id", "start_date").agg(F.min("plan_id").alias("plan_id"))
    after = daily.join(trials, "customer_id").where(F.col("start_date") > F.col("trial_date"))
    nxt = earliest_per_key(after, "customer_id", ["start_date", "plan_id"], []).select(
        "customer_id", F.col("plan_id").alias("next_plan_id")
    )
    cohort = trials.join(nxt, "customer_id", "left").select(
        month_key("trial_date").alias("cohort_month"), "next_plan_id"
    )
    agg = cohort.groupBy("cohort_month", "next_plan_id").agg(F.count("*").cast("bigint").alias("customers"))
    size = F.sum("customers").over(Window.partitionBy("cohort_month"))
    return agg.withColumn("percent_of_cohort", cohort_percent(F.col("customers"), size, 1))


def reactivations_after_churn(subs: DataFrame, churn_plan_id: int = CHURN) -> DataFrame:
    """Customers back on a trial or paid plan after their first churn: when and on which plan."""
    known = _known_events(subs)
    churns = known.where(F.col("plan_id") == churn_plan_id).groupBy("customer_id").agg(
        F.min("start_date").alias("churn_date")
    )
    daily = (
        known.where(F.col("plan_id").isin(TRIAL, BASIC_MONTHLY, PRO_MONTHLY, PRO_ANNUAL))
        .groupBy("customer_id", "start_date")
        .agg(F.min("plan_id").alias("plan_id"))
    )
    returns = daily.join(churns, "customer_id").where(F.col("start_date") > F.col("churn_date"))
    first = earliest_per_key(returns, "customer_id", ["start_date", "plan_id"], ["churn_date"])
    return first.select(
        "customer_id",
        "churn_date",
        F.col("start_date").alias("return_date"),
        F.col("plan_id").alias("return_plan_id"),
    )


def approx_customer_count(subs: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """HyperLogLog estimate of distinct customers.

    Each task builds a sketch of ``2**lg_k`` registers and the sketches are
    merged, so memory stays fixed however many customers there are; the
    relative standard error is about ``1.04 / sqrt(2**lg_k)`` (0.4% at 16).
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k))
    return subs.agg(estimate.cast("double").alias("customer_count_estimate"))


def current_plan(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Each customer's current plan: latest start, ties highest plan id; plan_name NULL if unknown."""
    latest = latest_per_key(_known_events(subs), "customer_id", ["start_date", "plan_id"], [])
    named = join_dimension(latest, plans.select("plan_id", "plan_name"), "plan_id", "left")
    return named.select("customer_id", "plan_id", "plan_name", "start_date")


def customer_lifetime_days(subs: DataFrame, plans: DataFrame, churn_plan_id: int = CHURN) -> DataFrame:
    """Days from each customer's first plan event to their first churn, grouped by first plan.

    A customer who never churned is measured to the last event day of the
    whole log.  Same-day first events go to the lower plan id.  Returns
    ``first_plan_id, first_plan_name`` (NULL for an unknown plan),
    ``customers, churned_customers`` and ``avg_lifetime_days`` (exact, 1 dp).

    The first event and first churn come from one aggregate per customer,
    combined inside each task before the shuffle; the log's last day is a
    scalar subquery evaluated once.
    """
    known = _known_events(subs)
    last_day = known.agg(F.max("start_date")).scalar()
    per_customer = known.groupBy("customer_id").agg(
        F.min(F.struct("start_date", "plan_id")).alias("_first"),
        F.min(F.when(F.col("plan_id") == churn_plan_id, F.col("start_date"))).alias("_churn_date"),
    )
    lives = per_customer.select(
        F.col("_first.plan_id").alias("first_plan_id"),
        F.col("_churn_date").isNotNull().alias("_churned"),
        F.datediff(F.coalesce(F.col("_churn_date"), last_day), F.col("_first.start_date")).alias("_days"),
    )
    totals = lives.groupBy("first_plan_id").agg(
        F.count("*").cast("bigint").alias("customers"),
        F.count_if("_churned").cast("bigint").alias("churned_customers"),
        F.sum("_days").cast("bigint").alias("_total_days"),
    )
    names = plans.select(F.col("plan_id").alias("first_plan_id"), F.col("plan_name").alias("first_plan_name"))
    named = join_dimension(totals, names, "first_plan_id", "left")
    return named.select(
        "first_plan_id",
        "first_plan_name",
        "customers",
        "churned_customers",
        exact_ratio("_total_days", "customers", 1).alias("avg_lifetime_days"),
    )


# Runners over the tables under ``base_dir``.


def _subs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "subscriptions")


def _plans(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "plans")


def run_customer_journey(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_journey(_subs(spark, base_dir), _plans(spark, base_dir))


def run_customer_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_count(_subs(spark, base_dir))


def run_monthly_trial_starts(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_trial_starts(_subs(spark, base_dir))


def run_plan_events_after_2020(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan_events_after(_subs(spark, base_dir), _plans(spark, base_dir), 2020)


def run_churn_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn_rate(_subs(spark, base_dir))


def run_churn_after_trial(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn_after_trial(_subs(spark, base_dir), _plans(spark, base_dir))


def run_plan_after_trial(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan_after_trial(_subs(spark, base_dir), _plans(spark, base_dir))


def run_plan_mix_at_2020_end(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan_mix_at(_subs(spark, base_dir), _plans(spark, base_dir), "2020-12-31")


def run_annual_plan_events_2020(spark: SparkSession, base_dir: str) -> DataFrame:
    return annual_plan_events(_subs(spark, base_dir), _plans(spark, base_dir), "pro annual", 2020)


def run_monthly_to_annual_2020(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_to_annual(_subs(spark, base_dir), year=2020)


def run_avg_days_trial_to_annual(spark: SparkSession, base_dir: str) -> DataFrame:
    return avg_days_between(_subs(spark, base_dir))


def run_trial_to_annual_day_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    return days_between_bins(_subs(spark, base_dir))


def run_downgrades_2020(spark: SparkSession, base_dir: str) -> DataFrame:
    return downgrades(_subs(spark, base_dir), year=2020)


def run_plan_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan_intervals(_subs(spark, base_dir))


def run_monthly_plan_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_plan_mix(_subs(spark, base_dir), _plans(spark, base_dir))


def run_plan_transition_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan_transition_counts(_subs(spark, base_dir))


def run_churn_events_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return churn_events_by_month(_subs(spark, base_dir))


def run_trial_cohort_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    return trial_cohort_conversion(_subs(spark, base_dir))


def run_reactivations_after_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    return reactivations_after_churn(_subs(spark, base_dir))


def run_approx_customer_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_customer_count(_subs(spark, base_dir))


def run_customer_lifetime_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_lifetime_days(_subs(spark, base_dir), _plans(spark, base_dir))
