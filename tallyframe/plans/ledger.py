"""Bank ledger reports: type totals, deposit habits, running balances and their growth.

Input ``customer_transactions`` holds one row per transaction with an
unsigned amount.  A row is a deposit when its type is ``deposit`` in any
letter case; every other row, a NULL type included, is a debit.  One
corporate account may hold a large share of all rows, so every per-customer
computation first reduces rows to (customer, day) or (customer, month). Sums by
month combine inside each task before any shuffle; where few rows share a sum, they
are dealt by its whole key instead, to tasks of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.calendar import month_key, utc_date
from tallyframe.functions.exact import exact_ratio, half_away_quotient
from tallyframe.functions.ledger import is_deposit, normalized_type, signed_amount
from tallyframe.operators.dims import join_dimension
from tallyframe.operators.balances import activity_cohort, mean_of_groups, period_closing_balance, period_growth
from tallyframe.operators.intervals import merge_spells, months_covered
from tallyframe.operators.parts import task_count
from tallyframe.operators.shares import duration_histogram
from tallyframe.operators.percentiles import rank_percentiles
from tallyframe.sources.tables import read_table


# Log2 of the register count of distinct-count sketches.
HLL_LG_K = 16
# Days without a transaction after which an account's next one starts a new spell of activity.
LONGEST_PAUSE = 30


def txn_type_totals(txns: DataFrame) -> DataFrame:
    """Amount and row count per transaction type, case folded; other spellings stay apart."""
    return txns.groupBy(normalized_type("txn_type").alias("txn_type")).agg(
        F.sum("txn_amount").cast("bigint").alias("total_amount"),
        F.count("*").cast("bigint").alias("transaction_count"),
    )


def avg_deposits(txns: DataFrame) -> DataFrame:
    """Mean over depositors of their mean deposit (2 dp) and of their deposit count (0 dp).

    Each customer's mean is rounded to 4 places first and kept as an integer
    count of 1/10000 units, so the second mean is again an exact division.
    """
    mean4 = half_away_quotient(F.sum("txn_amount").cast("decimal(38,0)") * 10_000, F.count("txn_amount"))
    return mean_of_groups(
        txns.where(is_deposit("txn_type")),
        ["customer_id"],
        [("avg_deposit_amount", mean4, 2, 10_000), ("avg_transactions", F.count("*"), 0, 1)],
    )


def monthly_active_depositors(txns: DataFrame, min_deposits: int = 2, others: int = 1) -> DataFrame:
    """Per month, customers with more than one deposit and exactly one other (typed) transaction."""
    counters = {
        "_dep": is_deposit("txn_type"),
        "_oth": F.col("txn_type").isNotNull() & ~is_deposit("txn_type"),
    }
    having = (F.col("_dep") >= min_deposits) & (F.col("_oth") == others)
    return activity_cohort(txns, "customer_id", month_key("txn_date"), counters, having, "customers").select(
        F.col("_period").alias("month"), "customers"
    )


def _dated(txns: DataFrame) -> DataFrame:
    return txns.where(F.col("txn_date").isNotNull())


def monthly_closing_balances(txns: DataFrame) -> DataFrame:
    """Running signed balance at the end of every month in which a customer transacted."""
    bal = period_closing_balance(
        _dated(txns), "customer_id", F.last_day("txn_date"), signed_amount(), "end_of_month"
    )
    return bal.select("customer_id", "end_of_month", "closing_balance")


def daily_closing_balances(txns: DataFrame) -> DataFrame:
    """Running signed balance at the end of every day on which a customer transacted."""
    bal = period_closing_balance(_dated(txns), "customer_id", F.col("txn_date"), signed_amount(), "txn_date", task_count(txns))
    return bal.select("customer_id", "txn_date", "closing_balance")


def balance_growth_pairs(balances: DataFrame, threshold_pct: int = 5) -> DataFrame:
    """Each active month against the customer's previous active month, with the growth flag."""
    pairs = period_growth(balances, "customer_id", "end_of_month", "closing_balance", threshold_pct)
    return pairs.select(
        "customer_id",
        "end_of_month",
        "previous_end_of_month",
        F.col("previous_closing_balance").alias("previous_balance"),
        "closing_balance",
        "growth",
        "increased",
    )


def balance_growth_share(balances: DataFrame, threshold_pct: int = 5) -> DataFrame:
    """Fraction (4 dp) of consecutive active-month pairs with a non-zero start that grow by more than 5%."""
    pairs = balance_growth_pairs(balances, threshold_pct).where(F.col("previous_balance") != 0)
    return pairs.agg(
        exact_ratio(F.count_if("increased"), F.count("*"), 4).alias(
            "percentage_of_customers_increasing_balance"
        )
    )


def monthly_balances_filled(txns: DataFrame) -> DataFrame:
    """Closing balance at every month end from a customer's first active month to the ledger's last.

    Each active month's balance is carried forward to the month ends before
    the customer's next active month (or the last month of the table).
    """
    last_m = _dated(txns).agg(F.last_day(F.max("txn_date"))).scalar()
    active = monthly_closing_balances(txns)
    w = Window.partitionBy("customer_id").orderBy("end_of_month")
    spans = active.withColumn("_next", F.lead("end_of_month").over(w)).withColumn("_last_m", last_m)
    until = F.coalesce(F.date_sub(F.trunc(F.col("_next"), "month"), 1), F.col("_last_m"))
    filled = spans.select(
        "customer_id",
        "closing_balance",
        "end_of_month",
        F.explode(months_covered(F.col("end_of_month"), until)).alias("_m"),
    )
    return filled.select(
        "customer_id",
        F.last_day("_m").alias("end_of_month"),
        "closing_balance",
        (F.last_day("_m") == F.col("end_of_month")).alias("active"),
    )


def monthly_average_balances(txns: DataFrame) -> DataFrame:
    """Average, lowest and highest end-of-day balance of each customer and month, all calendar days included.

    A balance holds from its day until the customer's next day with transactions. Each such
    step is cut at month ends only and weighs as many days as it lasts in a month, so
    no row is made for a day. Months run to the ledger's last; days before the first transaction have balance 0.
    """
    last_m = _dated(txns).agg(F.last_day(F.max("txn_date"))).scalar()
    days = daily_closing_balances(txns)
    following = F.lead("txn_date").over(Window.partitionBy("customer_id").orderBy("txn_date"))
    steps = days.select("customer_id", "txn_date", "closing_balance", F.coalesce(following, F.date_add(last_m, 1)).alias("_until"))
    months = F.sequence(F.trunc("txn_date", "month"), F.trunc(F.date_sub("_until", 1), "month"), F.expr("interval 1 month"))
    parts = steps.withColumn("_m", F.explode(months))
    held = F.datediff(F.least("_until", F.add_months("_m", 1)), F.greatest("txn_date", "_m"))
    totals = parts.groupBy("customer_id", F.last_day("_m").alias("end_of_month")).agg(
        F.sum(held).alias("_days"),
        F.sum(held * F.col("closing_balance").cast("decimal(38,0)")).alias("_sum"),
        F.min("closing_balance").alias("_low"),
        F.max("closing_balance").alias("_high"),
    )
    whole = F.col("_days") == F.day("end_of_month")
    return totals.select(
        "customer_id",
        "end_of_month",
        exact_ratio("_sum", F.day("end_of_month"), 2).alias("average_balance"),
        F.when(whole, F.col("_low")).otherwise(F.least("_low", F.lit(0))).alias("lowest_balance"),
        F.when(whole, F.col("_high")).otherwise(F.greatest("_high", F.lit(0))).alias("highest_balance"),
    )


def closing_balance_history(txns: DataFrame) -> DataFrame:
    """Month-end balances as they were known on any past day: each version with the days on which it held.

    A row counts from the UTC day on which it was recorded. It changes the balance of its own
    month and of every later month in which the customer has transactions, so the sums by (month, day recorded)
    are handed on to those months only. A balance is known once a row of its own month is; versions that
    change nothing are merged. Sums of one month and day recorded stay separate rows: the running total
    counts all rows of a day at once, so all but the first of them change nothing.
    """
    parts = task_count(txns)
    cell = ["customer_id", "_m", "known_from"]
    rows = _dated(txns).select("customer_id", F.last_day("txn_date").alias("_m"), utc_date("recorded_at").alias("known_from"), signed_amount().alias("_net"))
    # Few rows share a cell, so they are summed where they meet; a large account's rows are dealt by cell first.
    cells = rows.repartition(parts, *cell).groupBy(*cell).agg(F.sum("_net").alias("_net")).repartition(parts, "customer_id")
    own = F.collect_set("_m").over(Window.partitionBy("customer_id"))
    changes = cells.withColumn("_months", own).select(
        "customer_id", "known_from", "_net", "_m", F.explode(F.filter("_months", lambda m: m >= F.col("_m"))).alias("end_of_month")
    )
    in_time = Window.partitionBy("customer_id", "end_of_month").orderBy("known_from")
    known = changes.select(
        "customer_id", "end_of_month", "known_from",
        F.sum("_net").over(in_time).cast("bigint").alias("closing_balance"),
        F.max(F.col("_m") == F.col("end_of_month")).over(in_time).alias("_known"),
    ).where("_known")
    before = F.lag("closing_balance").over(in_time)
    versions = known.withColumn("_before", before).where(F.col("_before").isNull() | (F.col("_before") != F.col("closing_balance")))
    return versions.select("customer_id", "end_of_month", "known_from", F.lead("known_from").over(in_time).alias("known_to"), "closing_balance")


def activity_spells(txns: DataFrame, pause: int = LONGEST_PAUSE) -> DataFrame:
    """Spells of account activity: runs of transaction days at most ``pause`` days apart, with their rows and balance change."""
    days = _dated(txns).groupBy("customer_id", F.col("txn_date").alias("spell_start"), F.col("txn_date").alias("spell_end")).agg(
        F.count("*").alias("transactions"), F.sum(signed_amount()).cast("bigint").alias("balance_change")
    )
    return merge_spells(days, "customer_id", pause, ["transactions", "balance_change"])


def first_deposit_day(txns: DataFrame) -> DataFrame:
    """Each depositor's first deposit day with that day's deposit total and count."""
    daily = (
        _dated(txns)
        .where(is_deposit("txn_type"))
        .groupBy("customer_id", "txn_date")
        .agg(F.sum("txn_amount").alias("_total"), F.count("*").alias("_n"))
    )
    first = daily.groupBy("customer_id").agg(F.min(F.struct("txn_date", "_total", "_n")).alias("_f"))
    return first.select(
        "customer_id",
        F.col("_f.txn_date").alias("first_deposit_date"),
        F.col("_f._total").cast("bigint").alias("first_day_deposit_total"),
        F.col("_f._n").cast("bigint").alias("first_day_deposits"),
    )


def customer_ledger_summary(txns: DataFrame) -> DataFrame:
    """One row per customer: rows, activity span, active months, deposits, debits and final balance."""
    amount = F.coalesce(F.col("txn_amount"), F.lit(0))
    dep = is_deposit("txn_type")
    agg = txns.groupBy("customer_id").agg(
        F.count("*").cast("bigint").alias("transactions"),
        F.min("txn_date").alias("first_txn_date"),
        F.max("txn_date").alias("last_txn_date"),
        F.count_distinct(F.trunc("txn_date", "month")).cast("bigint").alias("active_months"),
        F.sum(F.when(dep, amount).otherwise(0)).cast("bigint").alias("total_deposits"),
        F.sum(F.when(dep, 0).otherwise(amount)).cast("bigint").alias("total_debits"),
    )
    return agg.withColumn("final_balance", (F.col("total_deposits") - F.col("total_debits")).cast("bigint"))


def late_transaction_audit(txns: DataFrame) -> DataFrame:
    """Per transaction month: rows, rows recorded after the month closed, their amount, worst delay."""
    rec_day = utc_date("recorded_at")
    month_start = F.trunc("txn_date", "month")
    late = rec_day >= F.add_months(month_start, 1)
    return (
        _dated(txns)
        .groupBy(month_start.alias("_m"))
        .agg(
            F.count("*").cast("bigint").alias("rows"),
            F.count_if(late).cast("bigint").alias("late_rows"),
            F.coalesce(F.sum(F.when(late, F.col("txn_amount"))), F.lit(0)).cast("bigint").alias("late_amount"),
            F.max(F.datediff(rec_day, F.col("txn_date"))).cast("int").alias("max_delay_days"),
        )
        .select(month_key("_m").alias("month"), "rows", "late_rows", "late_amount", "max_delay_days")
    )


def overdrawn_customers_by_month(balances: DataFrame) -> DataFrame:
    """Per month end: active customers, those with a negative closing balance, and the overdraft."""
    neg = F.col("closing_balance") < 0
    return balances.groupBy("end_of_month").agg(
        F.count_if(neg).cast("bigint").alias("overdrawn_customers"),
        F.coalesce(F.sum(F.when(neg, F.col("closing_balance"))), F.lit(0)).cast("bigint").alias("total_overdraft"),
        F.count("*").cast("bigint").alias("active_customers"),
    )


def region_month_end_balances(txns: DataFrame, nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Month-end balances summed per region of the stay covering each customer's month end.

    Each stay is expanded to the month ends it covers (stays are short, so
    mostly zero or one), which turns the interval lookup into an equi-join
    on (customer, month end).  Open stays are cut at the ledger's last month.
    """
    balances = monthly_closing_balances(txns)
    last_m = _dated(txns).agg(F.last_day(F.max("txn_date"))).scalar()
    capped_end = F.least(F.coalesce(F.col("end_date"), F.col("_last_m")), F.col("_last_m"))
    stays = nodes.withColumn("_last_m", last_m).select(
        "customer_id",
        "region_id",
        "start_date",
        F.explode(months_covered(F.col("start_date"), capped_end)).alias("_m"),
    ).select(
        "customer_id",
        "region_id",
        "start_date",
        F.last_day("_m").alias("end_of_month"),
    )
    # Latest covering start wins; ties go to the lowest region id.
    located = stays.groupBy("customer_id", "end_of_month").agg(
        F.max(F.struct(F.col("start_date"), (-F.col("region_id")).alias("_neg_region"))).alias("_s")
    ).select("customer_id", "end_of_month", (-F.col("_s._neg_region")).alias("region_id"))
    placed = balances.join(located, ["customer_id", "end_of_month"], "left")
    named = join_dimension(placed, regions, "region_id", "left")
    return named.groupBy("end_of_month", "region_name").agg(
        F.count("*").cast("bigint").alias("customers"),
        F.sum("closing_balance").cast("bigint").alias("total_balance"),
    )


def approx_monthly_active_customers(txns: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """HyperLogLog estimate of distinct transacting customers per month (fixed memory per month)."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k))
    return txns.groupBy(month_key("txn_date").alias("month")).agg(
        estimate.cast("double").alias("active_customers_estimate")
    )


def transaction_amount_bins(txns: DataFrame, width: int = 100, bins: int = 20) -> DataFrame:
    """Rows per (type, upper-inclusive ``width`` bin); amounts above the last bin go to NULL."""
    typed = txns.where(F.col("txn_amount").isNotNull()).select(
        normalized_type("txn_type").alias("txn_type"), "txn_amount"
    )
    return duration_histogram(typed, "txn_amount", width, bins, ["txn_type"], "transactions")


def transaction_amount_percentiles(txns: DataFrame) -> DataFrame:
    """Median, 80th and 95th percentile amount per (case folded) type, by the rank rule."""
    typed = txns.select(normalized_type("txn_type").alias("txn_type"), "txn_amount")
    return rank_percentiles(typed, ["txn_type"], "txn_amount").select(
        "txn_type", "metric", F.col("value").cast("bigint").alias("value")
    )


def balance_percentiles_by_month(balances: DataFrame) -> DataFrame:
    """Median, 80th and 95th percentile closing balance over the customers active in each month, by rank rule."""
    return rank_percentiles(balances, ["end_of_month"], "closing_balance").select(
        "end_of_month", "metric", F.col("value").cast("bigint").alias("value")
    )


def daily_type_totals(txns: DataFrame, max_late_days: int = 7) -> DataFrame:
    """Per (day, type) totals of rows recorded no later than ``max_late_days`` after their day ended."""
    on_time = utc_date("recorded_at") < F.date_add(F.col("txn_date"), max_late_days + 1)
    return (
        _dated(txns)
        .where(on_time)
        .groupBy(F.col("txn_date").alias("day"), normalized_type("txn_type").alias("txn_type"))
        .agg(
            F.sum("txn_amount").cast("bigint").alias("total_amount"),
            F.count("*").cast("bigint").alias("transaction_count"),
        )
    )


def _txns(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "customer_transactions")


def run_txn_type_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return txn_type_totals(_txns(spark, base_dir))


def run_avg_deposits(spark: SparkSession, base_dir: str) -> DataFrame:
    return avg_deposits(_txns(spark, base_dir))


def run_monthly_active_depositors(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_active_depositors(_txns(spark, base_dir))


def run_monthly_closing_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_closing_balances(_txns(spark, base_dir))


def run_balance_growth_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return balance_growth_share(monthly_closing_balances(_txns(spark, base_dir)))


def run_daily_closing_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_closing_balances(_txns(spark, base_dir))


def run_monthly_balances_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_balances_filled(_txns(spark, base_dir))


def run_first_deposit_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_deposit_day(_txns(spark, base_dir))


def run_customer_ledger_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_ledger_summary(_txns(spark, base_dir))


def run_late_transaction_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_transaction_audit(_txns(spark, base_dir))


def run_overdrawn_customers_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return overdrawn_customers_by_month(monthly_closing_balances(_txns(spark, base_dir)))


def run_region_month_end_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    return region_month_end_balances(
        _txns(spark, base_dir),
        read_table(spark, base_dir, "customer_nodes"),
        read_table(spark, base_dir, "regions"),
    )


def run_approx_monthly_active_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_monthly_active_customers(_txns(spark, base_dir))


def run_balance_growth_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return balance_growth_pairs(monthly_closing_balances(_txns(spark, base_dir)))


def run_balance_percentiles_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return balance_percentiles_by_month(monthly_closing_balances(_txns(spark, base_dir)))


def run_transaction_amount_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    return transaction_amount_bins(_txns(spark, base_dir))


def run_transaction_amount_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return transaction_amount_percentiles(_txns(spark, base_dir))


def run_monthly_average_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_average_balances(_txns(spark, base_dir))


def run_closing_balance_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return closing_balance_history(_txns(spark, base_dir))


def run_activity_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity_spells(_txns(spark, base_dir))
