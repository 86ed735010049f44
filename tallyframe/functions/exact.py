"""Exact division with half-away-from-zero rounding.

Percentages and averages in the reports are defined on exact fractions, not
on floating point: ``round(23 / 80 * 100, 1)`` must be 28.8, and a half must
round away from zero.  Doubles and Spark's decimal division (which keeps a
bounded number of digits and rounds once already) both get some of these
wrong, so the quotient is computed with integer division on ``decimal(38,0)``
operands and only the final, already rounded value is turned into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_away_quotient(num: Column | str, den: Column | str) -> Column:
    """Integer ``num / den`` rounded half away from zero; NULL when ``den`` is 0 or NULL.

    Both operands must hold whole numbers.  ``floor((2|n| + |d|) / 2|d|)`` is the
    magnitude of the rounded quotient; the sign is applied afterwards.
    """
    n = _col(num).cast(_WIDE)
    d = _col(den).cast(_WIDE)
    magnitude = F.call_function("div", (F.abs(n) * 2 + F.abs(d)).cast(_WIDE), (F.abs(d) * 2).cast(_WIDE))
    negative = (n < 0) != (d < 0)
    return F.when(d != 0, F.when(negative, -magnitude).otherwise(magnitude))


def exact_ratio(
    num: Column | str, den: Column | str, digits: int, scale: int = 1
) -> Column:
    """``round(scale * num / den, digits)`` computed exactly, returned as a double.

    ``num`` and ``den`` must be integral (counts, sums of whole amounts).  Use
    ``scale=100`` for percentages: the multiplication happens before the
    division, so no precision is lost.
    """
    p = 10**digits
    q = half_away_quotient(_col(num).cast(_WIDE) * F.lit(scale * p).cast(_WIDE), den)
    return q.cast("double") / F.lit(float(p))
