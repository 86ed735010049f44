"""Words of a text as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Tab, line feed, vertical tab, form feed, carriage return.
BREAKS = "\t\n\x0b\x0c\r"


def split_words(text: Column) -> Column:
    """Runs of characters other than blank, tab and line breaks, in text order; NULL for NULL."""
    return F.array_remove(F.split(F.translate(text, BREAKS, " " * len(BREAKS)), " "), "")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often a lambda refers to it."""
    return F.transform(F.array(value), use)[0]
