"""What plan histories have in common, and what they say about who leaves next.

Both jobs work on each customer's distinct plan events in the order of :func:`~tallyframe.plans.subscriptions.plan_intervals`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.shares import cohort_percent
from tallyframe.plans.billing import PAID_PLANS
from tallyframe.plans.subscriptions import CHURN, plan_intervals
from tallyframe.sources.tables import read_table

# Days in a slice of the life table, and how many days at an average risk each slice is given on top of its own.
SLICE_DAYS = 10
PRIOR_DAYS = 200


def frequent_plan_journeys(subs: DataFrame, percent: int = 1) -> DataFrame:
    """Sequences of two or more plans that at least ``percent`` of the customers go through, other plans between allowed.

    Spark's PrefixSpan extends only sequences that are frequent themselves, and looks for
    the next plan only in the rest of the histories that follow them. A customer counts once per journey.
    """
    histories = plan_intervals(subs).groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("seq", "plan_id"))).alias("_events"))
    sequences = histories.select(F.transform("_events", lambda e: F.array(e["plan_id"])).alias("sequence"))
    customers = subs.where("plan_id is not null and start_date is not null").agg(F.count_distinct("customer_id")).scalar()
    # The miner rounds its limit up in floating point, so it gets a slightly lower one and the exact test follows.
    miner = PrefixSpan(minSupport=0.999 * percent / 100, maxPatternLength=2**31 - 1)
    found = miner.findFrequentSequentialPatterns(sequences).withColumn("_all", customers)
    return found.where((F.size("sequence") > 1) & (F.col("freq") * 100 >= F.col("_all") * percent)).select(
        F.array_join(F.flatten("sequence").cast("array<string>"), ">").alias("journey"),
        F.col("freq").alias("customers"),
        cohort_percent(F.col("freq"), F.col("_all")).alias("percent_of_customers"),
    )


def _life_table(durations: list[tuple[int, int, int, int]], horizon: int) -> list[float]:
    """Chance to churn within ``horizon`` days, by slice of days already spent on a plan.

    ``durations`` has (days, spells, ended, churned) of one plan. The daily risks of a slice come from all
    spells that reached it, those still running included.
    """
    slices = max(days for days, *_ in durations) // SLICE_DAYS + 1
    at_risk, ended, churned = ([0.0] * slices for _ in range(3))
    for days, spells, ends, churns in durations:
        last = days // SLICE_DAYS
        for i in range(last):
            at_risk[i] += SLICE_DAYS * spells
        at_risk[last] += (days % SLICE_DAYS) * spells
        ended[last] += ends
        churned[last] += churns
    total = max(sum(at_risk), 1.0)
    chances = []
    for first in range(slices):
        staying, chance = 1.0, 0.0
        for i in range(first, first + horizon // SLICE_DAYS):
            i = min(i, slices - 1)
            leave, churn = ((x[i] + PRIOR_DAYS * sum(x) / total) / (at_risk[i] + PRIOR_DAYS) for x in (ended, churned))
            leaving = min(1.0, leave * SLICE_DAYS)
            chance += staying * leaving * churn / leave if leave else 0.0
            staying *= 1 - leaving
        chances.append(chance)
    return chances


def churn_risk_scores(subs: DataFrame, as_of: dt.date, horizon: int = 90) -> DataFrame:
    """How likely each paying customer is to churn within ``horizon`` days after ``as_of``.

    The risk is learned from a life table: for every plan and age of a plan, how many spells reached that
    age and how many ended in churn there. Rows dated after ``as_of`` are never read, so the
    table holds nothing that was not known that day; spells still running count for the days they have lasted.
    A customer's score adds up the risks of the days ahead, less the chance to have changed plan before.
    Only spell counts by plan and length in days reach the driver.
    """
    known = subs.where(F.col("start_date") <= F.lit(as_of))
    spans = plan_intervals(known)
    churns = known.where(F.col("plan_id") == CHURN).select("customer_id", F.col("start_date").alias("end_date"), F.lit(1).alias("_churned")).distinct()
    days = F.datediff(F.coalesce("end_date", F.lit(as_of)), "start_date")
    paid = spans.where(F.col("plan_id").isin(*PAID_PLANS)).withColumn("_days", days)
    spells = paid.where("end_date is null or _days > 0").join(churns, ["customer_id", "end_date"], "left")
    counts = spells.groupBy("plan_id", "_days").agg(F.count("*"), F.count("end_date"), F.count("_churned")).collect()
    tables = {plan: _life_table([tuple(c[1:]) for c in counts if c.plan_id == plan], horizon) for plan in {c.plan_id for c in counts}}
    scores = [(plan, i, chance) for plan, chances in tables.items() for i, chance in enumerate(chances)]
    risks = subs.sparkSession.createDataFrame(scores, "plan_id int, _slice int, churn_probability double")
    current = paid.where("end_date is null").withColumn("_slice", (F.col("_days") / SLICE_DAYS).cast("int"))
    return current.join(F.broadcast(risks), ["plan_id", "_slice"]).select("customer_id", "plan_id", "churn_probability")


def run_frequent_plan_journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    return frequent_plan_journeys(read_table(spark, base_dir, "subscriptions"))


def run_churn_risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores as of 30 June 2021."""
    return churn_risk_scores(read_table(spark, base_dir, "subscriptions"), dt.date(2021, 6, 30))
