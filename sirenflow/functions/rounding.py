"""Exact rounding of ratios.

Doubles round 1.005 and 14.375 inconsistently between engines, and decimal
division rounds once at its own scale before any second rounding. These
helpers round integer ratios exactly, half away from zero, with SQL's integral
division (`div`), and convert to double only at the end.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_unscaled(num, den, scale: int) -> Column:
    """round(num / den, scale) * 10**scale as an exact bigint.

    `num` and `den` must be integer-valued and `den` positive; the result is
    NULL when `den` is 0 or NULL. Rounds half away from zero.
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    factor = F.lit(10 ** scale).cast("decimal(38,0)")
    mag = (F.lit(2).cast("decimal(38,0)") * F.abs(n) * factor + d).cast("decimal(38,0)")
    q = F.call_function("div", mag, (d * F.lit(2)).cast("decimal(38,0)"))
    return F.when(d > 0, F.when(n < 0, -q).otherwise(q))


def mean_decimal(total, count, scale: int, precision: int) -> Column:
    """total / count as an exact decimal, rounded half away from zero; NULL without a count.

    `div` gives a bigint, so whole units and the rest are divided apart:
    only the rest is scaled up.
    """
    n, d = _col(total).cast("decimal(38,0)"), _col(count).cast("decimal(38,0)")
    whole = F.when(d > 0, F.call_function("div", n, d))
    rest = n - whole * d
    return (whole + decimal_from_unscaled(rounded_unscaled(rest, d, scale), scale, precision)).cast(
        f"decimal({precision},{scale})")


def round_ratio(num, den, scale: int = 2) -> Column:
    """round(num / den, scale) as double, exact and half away from zero.

    IEEE division of two exact doubles is correctly rounded, so q / 10**scale
    is the double nearest to the decimal result.
    """
    q = rounded_unscaled(num, den, scale)
    return q.cast("double") / F.lit(float(10 ** scale))


def decimal_from_unscaled(unscaled_value, scale: int, precision: int) -> Column:
    """An exact decimal(precision, scale) from its unscaled integer."""
    factor = F.lit(Decimal(1).scaleb(-scale))
    return (_col(unscaled_value).cast(f"decimal({precision},0)") * factor).cast(
        f"decimal({precision},{scale})")


def unscaled(dec, scale: int) -> Column:
    """The exact integer value of a decimal times 10**scale."""
    factor = F.lit(Decimal(10) ** scale).cast(f"decimal({scale + 1},0)")
    return (_col(dec) * factor).cast("decimal(38,0)")
