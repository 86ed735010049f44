"""The streaming jobs: trial starts, closing balances, daily type totals, clean weekly sales."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.functions.calendar import month_key
from tallyframe.plans.incremental import (
    finish_days, finished_days, store_day_sums, store_monthly_nets, store_spells, stored_balances, stored_spells,
)
from tallyframe.plans.sales import CLEAN_COLUMNS, clean_weekly_sales
from tallyframe.sources.schemas import CUSTOMER_TRANSACTIONS, SUBSCRIPTIONS, WEEKLY_SALES


# Spark's state store that keeps aggregation state in RocksDB on executor disk and
# checkpoints only changelogs, so per-key state can outgrow executor memory.
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
CHANGELOG_KEY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming aggregation state on disk unless the session already picked a state store.

    The ledger and subscription aggregates have one state row per key for as
    long as the stream runs, which on a large ledger does not fit in memory.
    A query started from an existing checkpoint keeps the store recorded there.
    """
    if spark.conf.get(STATE_STORE_KEY, None) is None:
        spark.conf.set(STATE_STORE_KEY, DISK_STATE_STORE)
        if spark.conf.get(CHANGELOG_KEY, None) is None:
            spark.conf.set(CHANGELOG_KEY, "true")


def _source(spark: SparkSession, source_dir: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def _start(writer, checkpoint_dir: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()


# Monthly trial starts ----------------------------------------------------------


def trial_starts_updates(stream: DataFrame, trial_id: int = 0) -> DataFrame:
    """Running trial count per start month; every trial row counts, however late it arrives."""
    return (
        stream.where(F.col("plan_id") == trial_id)
        .groupBy(month_key("start_date").alias("month"))
        .agg(F.count("*").cast("bigint").alias("trial_starts"))
    )


def start_trial_starts(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, once: bool = False, max_files: int | None = None
) -> StreamingQuery:
    """Keep ``sink_dir`` (one folder per month) equal to the monthly trial counts so far.

    Update mode emits only the months a micro-batch changed, with their full
    counts; each is written over its month folder, so replaying a batch
    after a failure writes the same values again.
    """

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        (
            batch.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month")
            .parquet(sink_dir)
        )

    use_disk_state(spark)
    updates = trial_starts_updates(_source(spark, source_dir, SUBSCRIPTIONS, max_files))
    return _start(updates.writeStream.outputMode("update").foreachBatch(upsert), checkpoint_dir, once)


def read_trial_starts(spark: SparkSession, sink_dir: str) -> DataFrame:
    return spark.read.schema("trial_starts bigint, month string").parquet(sink_dir).select("month", "trial_starts")


def run_trial_starts(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, max_files: int | None = None) -> DataFrame:
    _run(start_trial_starts(spark, source_dir, sink_dir, checkpoint_dir, once=True, max_files=max_files))
    return read_trial_starts(spark, sink_dir)


# Monthly closing balances ------------------------------------------------------


def start_closing_balances(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    once: bool = False,
    max_files: int | None = None,
) -> StreamingQuery:
    """Maintain monthly closing balances under ``state_dir`` from the ledger stream.

    Each micro-batch stores its own sums by customer and month in a folder named by
    the batch, and the balances are read from all of them. The stream keeps no state, a
    late row revises its month and every later one, and a replayed batch replaces itself.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        store_monthly_nets(batch, state_dir, F.lit(f"batch-{batch_id}"))

    rows = _source(spark, source_dir, CUSTOMER_TRANSACTIONS, max_files)
    return _start(rows.writeStream.foreachBatch(store), checkpoint_dir, once)


def run_closing_balances(
    spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str, max_files: int | None = None
) -> DataFrame:
    _run(start_closing_balances(spark, source_dir, state_dir, checkpoint_dir, once=True, max_files=max_files))
    return stored_balances(spark, state_dir)


# Activity spells ---------------------------------------------------------------


def start_activity_spells(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, once: bool = False, max_files: int | None = None
) -> StreamingQuery:
    """Maintain each customer's spells of account activity under ``sink_dir`` from the ledger stream.

    A micro-batch stores the spells of its own rows in a folder named by the batch. Reading
    joins spells of different batches that touch, so a late row may extend a spell or make one of two, however late
    it comes, and the stream keeps no state. A replayed batch replaces itself.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        store_spells(batch, sink_dir, f"batch-{batch_id}")

    rows = _source(spark, source_dir, CUSTOMER_TRANSACTIONS, max_files)
    return _start(rows.writeStream.foreachBatch(store), checkpoint_dir, once)


def run_activity_spells(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, max_files: int | None = None
) -> DataFrame:
    _run(start_activity_spells(spark, source_dir, sink_dir, checkpoint_dir, once=True, max_files=max_files))
    return stored_spells(spark, sink_dir)


# Daily type totals -------------------------------------------------------------

# Days a row may be recorded after its transaction day has ended and still count.
MAX_LATE_DAYS = 7


def start_daily_type_totals(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, once: bool = False, max_files: int | None = None
) -> StreamingQuery:
    """Add each finished day's totals to ``sink_dir`` once.

    Arrival decides: a row counts when it is recorded before ``txn_date + MAX_LATE_DAYS + 1``
    (UTC), and a day is finished when rows recorded from then on arrive. A row with a wrong date
    thus closes no other day. Each micro-batch stores its sums and the days it finishes
    in folders named by the batch, so a replayed batch replaces itself.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        store_day_sums(batch, sink_dir, f"batch-{batch_id}", MAX_LATE_DAYS)
        finish_days(batch.sparkSession, sink_dir, f"batch-{batch_id}", MAX_LATE_DAYS)

    rows = _source(spark, source_dir, CUSTOMER_TRANSACTIONS, max_files)
    return _start(rows.writeStream.foreachBatch(store), checkpoint_dir, once)


def close_daily_type_totals(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Write the days still open, while the stream is stopped, and return all totals.

    The stream can go on afterwards: on-time rows of a closed day are added to it.
    """
    finish_days(spark, sink_dir, f"close-{uuid.uuid4().hex}", None)
    return read_daily_type_totals(spark, sink_dir)


def read_daily_type_totals(spark: SparkSession, sink_dir: str) -> DataFrame:
    return finished_days(spark, sink_dir)


def run_daily_type_totals(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, max_files: int | None = None
) -> DataFrame:
    _run(start_daily_type_totals(spark, source_dir, sink_dir, checkpoint_dir, once=True, max_files=max_files))
    return read_daily_type_totals(spark, sink_dir)


# Clean weekly sales ------------------------------------------------------------


def start_clean_weekly_sales(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, once: bool = False, max_files: int | None = None
) -> StreamingQuery:
    """Cleanse arriving weekly sales files and append them to the clean table.

    The Parquet sink records committed files in its own log, and readers of
    ``sink_dir`` only see committed files, so each input row appears exactly
    once even if a micro-batch is retried.
    """
    clean = clean_weekly_sales(_source(spark, source_dir, WEEKLY_SALES, max_files))
    writer = clean.writeStream.outputMode("append").format("parquet").option("path", sink_dir)
    return _start(writer, checkpoint_dir, once)


def read_clean_weekly_sales(spark: SparkSession, sink_dir: str) -> DataFrame:
    return spark.read.parquet(sink_dir).select(*CLEAN_COLUMNS)


def run_clean_weekly_sales(
    spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, max_files: int | None = None
) -> DataFrame:
    _run(start_clean_weekly_sales(spark, source_dir, sink_dir, checkpoint_dir, once=True, max_files=max_files))
    return read_clean_weekly_sales(spark, sink_dir)
