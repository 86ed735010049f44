"""Calendar keys and day/month/year text parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day/month/year text: one- or two-digit day and month, two- or four-digit year
# but 0000, and nothing after it, not even a line break.
DMY_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{2}|(?!0000)\d{4})\z"
# Two-digit years from this value up belong to the 1900s, below it to the 2000s.
TWO_DIGIT_YEAR_PIVOT = 70


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key(d: Column | str) -> Column:
    """The text ``YYYY-MM-01`` of a date's month (NULL stays NULL)."""
    return F.date_format(_col(d), "yyyy-MM-01")


def month_end(d: Column | str) -> Column:
    """Last day of the date's month."""
    return F.last_day(_col(d))


def sunday_week(d: Column | str) -> Column:
    """Sunday-first week of the year, 0-53; days before the first Sunday are week 0.

    ``dayofweek`` is 1 for Sunday, so ``doy + 7 - dow`` steps up by 7 exactly on
    each Sunday.
    """
    d = _col(d)
    return ((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def parse_day_month_year(text: Column | str) -> Column:
    """Parse ``d/m/yy`` or ``d/m/yyyy`` text into a date; anything else gives NULL.

    Day and month may omit the leading zero.  A two-digit year of 70-99 is
    19xx and 00-69 is 20xx.  Impossible dates (``31/2/2020``) give NULL.
    """
    t = _col(text)
    ok = t.rlike(DMY_PATTERN)
    day = F.regexp_extract(t, DMY_PATTERN, 1)
    month = F.regexp_extract(t, DMY_PATTERN, 2)
    year_text = F.regexp_extract(t, DMY_PATTERN, 3)
    year = F.when(
        F.length(year_text) == 2,
        F.when(
            year_text.cast("int") >= TWO_DIGIT_YEAR_PIVOT, F.concat(F.lit("19"), year_text)
        ).otherwise(F.concat(F.lit("20"), year_text)),
    ).otherwise(year_text)
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(ok, F.try_to_date(iso, "yyyy-MM-dd"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    )
