"""Cleansing of text-coded columns: calendar fields from a date text, labels from a code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.calendar import parse_day_month_year, sunday_week

# Age band by the last character of a segment code.
AGE_BANDS = (("1", "Young Adults"), ("2", "Middle Aged"), ("3", "Retirees"), ("4", "Retirees"))
# Demographic by the first character of a segment code, compared without case.
DEMOGRAPHICS = (("C", "Couples"), ("F", "Families"))
# Label for a code that matches no rule.
UNKNOWN = "unknown"


def calendar_fields(text: Column) -> dict[str, Column]:
    """Date and calendar columns parsed from a day/month/year text column."""
    d = parse_day_month_year(text)
    return {
        "week_date": d,
        "week_number": sunday_week(d),
        "month_number": F.month(d),
        "calendar_year": F.year(d),
    }


def decode_code(code: Column, rules: Sequence[tuple[str, str]], default: str) -> Column:
    """Label from a code character: the first rule whose character matches wins, else ``default``."""
    expr = None
    for char, label in rules:
        cond = code == F.lit(char)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.coalesce(expr.otherwise(F.lit(default)), F.lit(default))


def decode_segment(segment: Column) -> dict[str, Column]:
    """``age_band`` from the last character and ``demographic`` from the first (any case)."""
    last = F.substring(segment, -1, 1)
    first = F.upper(F.substring(segment, 1, 1))
    return {
        "age_band": decode_code(last, AGE_BANDS, UNKNOWN),
        "demographic": decode_code(first, DEMOGRAPHICS, UNKNOWN),
    }


def calendar_enrich(df: DataFrame, column: str) -> DataFrame:
    """Replace a day/month/year text ``column`` by ``week_date`` and add week, month and year.

    One projection: no shuffle, no row dropped; unparseable text gives NULLs.
    """
    fields = calendar_fields(F.col(column))
    return df.withColumns(fields).drop(*([column] if column not in fields else []))


def decode_segments(df: DataFrame, column: str = "segment") -> DataFrame:
    """Add ``age_band`` and ``demographic`` decoded from a segment code column, keeping the code."""
    return df.withColumns(decode_segment(F.col(column)))
