"""Weekly sales: cleansing the raw weekly slices, then the sales reports.

``weekly_sales`` arrives pre-aggregated per week and slice (region, platform,
segment, customer type) with a day/month/year text date and a packed segment
code.  :func:`clean_weekly_sales` turns it into typed calendar columns and
decoded labels without dropping a row; every report reads that clean form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.calendar import parse_day_month_year
from tallyframe.functions.exact import exact_ratio
from tallyframe.operators.cleansing import calendar_enrich, decode_segments
from tallyframe.operators.shares import group_share, pivot_share, ratio_of_sums, share_of_total
from tallyframe.sources.tables import read_table

# Column order of the clean table.
CLEAN_COLUMNS = (
    "week_date",
    "week_number",
    "month_number",
    "calendar_year",
    "segment",
    "age_band",
    "demographic",
    "avg_transaction",
    "region",
    "platform",
    "customer_type",
    "sales",
    "transactions",
)


def clean_weekly_sales(raw: DataFrame) -> DataFrame:
    """One clean row per raw row: parsed date and calendar fields, decoded segment, sales per transaction.

    A single projection - no shuffle, no row dropped; unparseable dates become NULL.
    """
    enriched = decode_segments(calendar_enrich(raw, "week_date"))
    return enriched.select(
        "week_date",
        F.col("week_number").cast("int").alias("week_number"),
        F.col("month_number").cast("int").alias("month_number"),
        F.col("calendar_year").cast("int").alias("calendar_year"),
        "segment",
        "age_band",
        "demographic",
        exact_ratio(F.col("sales"), F.col("transactions"), 2).alias("avg_transaction"),
        "region",
        "platform",
        "customer_type",
        F.col("sales").cast("bigint").alias("sales"),
        F.col("transactions").cast("bigint").alias("transactions"),
    )


def week_day_names(clean: DataFrame) -> DataFrame:
    """Distinct full weekday names of the week dates (NULL when a date is missing)."""
    return clean.select(F.date_format("week_date", "EEEE").alias("week_date_day")).distinct()


def rows_by_year(clean: DataFrame) -> DataFrame:
    """Rows with a transaction count per calendar year, sorted by year (NULL first)."""
    return (
        clean.groupBy("calendar_year")
        .agg(F.count("transactions").cast("bigint").alias("transcations_count"))
        .orderBy(F.col("calendar_year").asc_nulls_first())
    )


def sales_by_region_month(clean: DataFrame) -> DataFrame:
    """Sales per region and month number, years pooled, sorted by region then month."""
    return (
        clean.groupBy("region", "month_number")
        .agg(F.sum("sales").cast("bigint").alias("total_sales_amount"))
        .orderBy("region", "month_number")
    )


def rows_by_platform(clean: DataFrame) -> DataFrame:
    """Weekly summary rows per platform."""
    return clean.groupBy("platform").agg(F.count("*").cast("bigint").alias("transactions_count_for_platform"))


def platform_monthly_share(clean: DataFrame) -> DataFrame:
    """Retail and Shopify percent (2 dp) of each (year, month)'s sales."""
    return pivot_share(
        clean,
        ["calendar_year", "month_number"],
        "platform",
        ["Retail", "Shopify"],
        "sales",
        ["retail_sales_percentage", "shopify_sales_percentage"],
    )


def demographic_yearly_share(clean: DataFrame) -> DataFrame:
    """Couples, Families and unknown percent (2 dp) of each year's sales."""
    return pivot_share(
        clean,
        ["calendar_year"],
        "demographic",
        ["Couples", "Families", "unknown"],
        "sales",
        ["couples_percentage", "Families_percentage", "unknown_percentage"],
    )


def retail_contribution_by_band(clean: DataFrame, platform: str = "Retail") -> DataFrame:
    """Retail sales per (age band, demographic) and percent (2 dp) of all retail sales, largest first."""
    agg = (
        clean.where(F.col("platform") == platform)
        .groupBy("age_band", "demographic")
        .agg(F.sum("sales").cast("bigint").alias("total_retail_sales"))
    )
    return share_of_total(agg, "total_retail_sales", "retail_sales_contribution_pct").orderBy(
        F.col("retail_sales_contribution_pct").desc()
    )


def transaction_size_by_year_platform(clean: DataFrame) -> DataFrame:
    """Total sales over total transactions (0 dp) per (year, platform), sorted by year."""
    return ratio_of_sums(
        clean, ["calendar_year", "platform"], "sales", "transactions", "transaction_size", 0
    ).orderBy(F.col("calendar_year").asc_nulls_first())


def age_band_share_by_region_year(clean: DataFrame) -> DataFrame:
    """Each age band's sales and percent (2 dp) of its region's sales in the year."""
    return group_share(
        clean,
        ["region", "calendar_year", "age_band"],
        ["region", "calendar_year"],
        "sales",
        "sales",
        "sales_percentage",
    )


def weekly_totals(clean: DataFrame) -> DataFrame:
    """Company-wide sales, transactions, slice rows and distinct regions per dated week."""
    return (
        clean.where(F.col("week_date").isNotNull())
        .groupBy("week_date")
        .agg(
            F.sum("sales").cast("bigint").alias("sales"),
            F.sum("transactions").cast("bigint").alias("transactions"),
            F.count("*").cast("bigint").alias("slices"),
            F.count_distinct("region").cast("bigint").alias("regions"),
        )
    )


def yearly_region_sales_growth(clean: DataFrame) -> DataFrame:
    """Sales per region and year with the percent change (2 dp) over the region's previous year present."""
    yearly = (
        clean.where(F.col("calendar_year").isNotNull())
        .groupBy("region", "calendar_year")
        .agg(F.sum("sales").cast("bigint").alias("sales"))
    )
    w = Window.partitionBy("region").orderBy("calendar_year")
    with_prev = yearly.withColumn("previous_sales", F.lag("sales").over(w))
    return with_prev.withColumn(
        "growth_percentage",
        exact_ratio(F.col("sales") - F.col("previous_sales"), F.col("previous_sales"), 2, 100),
    )


def weekly_sales_bad_dates(raw: DataFrame) -> DataFrame:
    """Raw week_date texts that are missing, do not parse, or are not a Monday, with their row counts."""
    d = parse_day_month_year(F.col("week_date"))
    reason = (
        F.when(F.col("week_date").isNull(), F.lit("missing"))
        .when(d.isNull(), F.lit("unparseable"))
        .when(F.dayofweek(d) != 2, F.lit("not monday"))
    )
    return (
        raw.select("week_date", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("week_date", "reason")
        .agg(F.count("*").cast("bigint").alias("rows"))
    )


def sales_change_impact(clean: DataFrame, change_week: int = 24, weeks: int = 12) -> DataFrame:
    """Sales in the weeks before and after a change, in total and by each dimension, every year in the same weeks.

    ``change_week`` is the number of the first week with the change. Grouping sets compute the total and all
    dimensions from one scan.
    """
    names = ["region", "platform", "age_band", "demographic", "customer_type"]
    week = F.col("week_number")
    rows = clean.where((week >= change_week - weeks) & (week < change_week + weeks))
    sums = rows.groupingSets([["calendar_year"]] + [["calendar_year", n] for n in names], "calendar_year", *names).agg(
        F.grouping_id().alias("_set"),
        F.coalesce(F.sum(F.when(week < change_week, F.col("sales"))), F.lit(0)).alias("sales_before"),
        F.coalesce(F.sum(F.when(week >= change_week, F.col("sales"))), F.lit(0)).alias("sales_after"),
    )
    # A grouping id has a bit for each column that is summed over, the first column's on the left.
    by_all = 2 ** len(names) - 1
    dimension, value = F.lit("total"), F.lit("all")
    for i, name in enumerate(reversed(names)):
        dimension = F.when(F.col("_set") == by_all - 2**i, name).otherwise(dimension)
        value = F.when(F.col("_set") == by_all - 2**i, F.col(name)).otherwise(value)
    change = F.col("sales_after") - F.col("sales_before")
    return sums.select(
        "calendar_year",
        dimension.alias("dimension"),
        value.alias("value"),
        "sales_before",
        "sales_after",
        change.alias("sales_change"),
        exact_ratio(change, F.col("sales_before"), 2, 100).alias("change_percentage"),
    )


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_weekly_sales(read_table(spark, base_dir, "weekly_sales"))


def run_week_day_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return week_day_names(_clean(spark, base_dir))


def run_rows_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return rows_by_year(_clean(spark, base_dir))


def run_sales_by_region_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_by_region_month(_clean(spark, base_dir))


def run_rows_by_platform(spark: SparkSession, base_dir: str) -> DataFrame:
    return rows_by_platform(_clean(spark, base_dir))


def run_platform_monthly_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return platform_monthly_share(_clean(spark, base_dir))


def run_demographic_yearly_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return demographic_yearly_share(_clean(spark, base_dir))


def run_retail_contribution_by_band(spark: SparkSession, base_dir: str) -> DataFrame:
    return retail_contribution_by_band(_clean(spark, base_dir))


def run_transaction_size_by_year_platform(spark: SparkSession, base_dir: str) -> DataFrame:
    return transaction_size_by_year_platform(_clean(spark, base_dir))


def run_age_band_share_by_region_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return age_band_share_by_region_year(_clean(spark, base_dir))


def run_weekly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_totals(_clean(spark, base_dir))


def run_yearly_region_sales_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return yearly_region_sales_growth(_clean(spark, base_dir))


def run_weekly_sales_bad_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_sales_bad_dates(read_table(spark, base_dir, "weekly_sales"))


def run_sales_change_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Effect of the change of 15 June 2020, in week 24."""
    return sales_change_impact(_clean(spark, base_dir))
