"""Joining a fact table to a dimension table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_dimension(fact: DataFrame, dim: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join ``fact`` to ``dim``. Spark ships ``dim`` to every task if its size in bytes allows, else it shuffles both."""
    return fact.join(dim, on=on, how=how)
