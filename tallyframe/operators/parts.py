"""How many tasks a table's rows are dealt to, so that a task's memory does not grow with the table."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task groups or sorts, about.
TASK_ROWS = 500_000


def task_count(df: DataFrame) -> int:
    """Number of partitions that leaves about ``TASK_ROWS`` rows of ``df`` in each; counts the rows."""
    return max(1, -(-df.count() // TASK_ROWS))
