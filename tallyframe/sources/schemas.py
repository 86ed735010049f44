"""Declared schemas of the six input tables.

Reading with a declared schema means a file whose column types drift fails
loudly instead of silently changing results, and the planner needs no
schema inference pass over the files.
"""

from pyspark.sql import types as T

PLANS = T.StructType(
    [
        T.StructField("plan_id", T.IntegerType()),
        T.StructField("plan_name", T.StringType()),
        T.StructField("price", T.DecimalType(7, 2)),
    ]
)

REGIONS = T.StructType(
    [
        T.StructField("region_id", T.IntegerType()),
        T.StructField("region_name", T.StringType()),
    ]
)

SUBSCRIPTIONS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("plan_id", T.IntegerType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

CUSTOMER_NODES = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("region_id", T.IntegerType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]
)

CUSTOMER_TRANSACTIONS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("txn_date", T.DateType()),
        T.StructField("txn_type", T.StringType()),
        T.StructField("txn_amount", T.LongType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

WEEKLY_SALES = T.StructType(
    [
        T.StructField("week_date", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("customer_type", T.StringType()),
        T.StructField("transactions", T.LongType()),
        T.StructField("sales", T.LongType()),
    ]
)

SCHEMAS = {
    "plans": PLANS,
    "regions": REGIONS,
    "subscriptions": SUBSCRIPTIONS,
    "customer_nodes": CUSTOMER_NODES,
    "customer_transactions": CUSTOMER_TRANSACTIONS,
    "weekly_sales": WEEKLY_SALES,
}
