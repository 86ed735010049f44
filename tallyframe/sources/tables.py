"""Readers for the input tables and writers for stored results."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tallyframe.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (``<base_dir>/<name>.parquet``)."""
    return posixpath.join(base_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    Only the columns a query selects are read (Parquet column pruning), and
    filters written on the result are pushed into the scan.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def output_root(spark: SparkSession) -> str:
    """Folder where jobs store their tables.

    ``spark.tallyframe.output.dir`` when set, else ``tallyframe`` under the
    session's warehouse folder, which a cluster points at shared storage.
    """
    root = spark.conf.get("spark.tallyframe.output.dir", None)
    if not root:
        root = posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "tallyframe")
    return root.rstrip("/")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Store ``df`` as Parquet at ``path``, replacing what a previous run stored there.

    With ``partition_by``, rows are rebalanced on those columns first, so each
    folder gets few files while a large folder is still split across tasks.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by)
    writer.parquet(path)
