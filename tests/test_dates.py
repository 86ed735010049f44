"""Day/month/year texts: only complete and possible dates are read."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyframe.functions.calendar import parse_day_month_year


@pytest.mark.parametrize(
    ("text", "date"),
    [("31/8/20", dt.date(2020, 8, 31)), ("31/8/20\n", None), ("1/1/0000", None), ("31/2/2020", None), ("01/09/1999", dt.date(1999, 9, 1)), (" 1/1/20", None)],
)
def test_parse_day_month_year(spark, text, date):
    assert spark.range(1).select(parse_day_month_year(F.lit(text))).first()[0] == date
