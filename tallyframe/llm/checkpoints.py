"""Reliable checkpoints in the folder that the cluster shares."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame


#: Rows of ids and keys that one task handles.
TASK_ROWS = 250_000


def _folder(df: DataFrame) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` or, without it, to a new temporary one."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(context.getConf().get("spark.checkpoint.dir") or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, computed once and read back from ``spark.checkpoint.dir``, so that a lost executor costs nothing.

    A session without that setting (a local one) gets a new temporary folder.
    """
    _folder(df)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, written as Parquet to a new folder beside the checkpoints and read back."""
    path = f"{_folder(df)}/{name.replace(' ', '-')}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def in_few_parts(df: DataFrame, rows: int) -> DataFrame:
    """``df``, a table of up to about ``rows`` short rows, in no more partitions than they need.

    A shuffle writes files for each partition that it reads. Steps that follow each other on small tables
    would otherwise leave more files than data.
    """
    return df.coalesce(max(1, -(-rows // TASK_ROWS)))
