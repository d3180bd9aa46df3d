"""Forecast accuracy measures as exact decimal expressions.

``accuracy = 1 - |actual - pred| / actual`` per row and
``1 - sum|actual - pred| / sum actual`` per group (one minus WMAPE).  Neither
is clamped, so both can be negative.  Ratios are rounded half up to two
decimals with integer arithmetic on the unscaled values, so no intermediate
decimal rounding can move a result across a half-cent boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def absolute_error(actual: Column, pred: Column) -> Column:
    """``|actual - pred|`` exactly; null when either side is null."""
    return F.abs(actual - pred)


def ratio_hundredths(num: Column, den: Column) -> Column:
    """``num / den`` rounded half up (away from zero) to 2 places, as decimal(10,2).

    ``num`` and ``den`` are decimals with at most two fractional digits.  A zero
    or null denominator gives null.
    """
    n = (num * 100).cast("decimal(38,0)")
    d = (den * 100).cast("decimal(38,0)")
    flip = F.when(d < 0, F.lit(-1)).otherwise(F.lit(1))
    n = n * flip
    d = d * flip
    # round_half_up(|n| / d * 100) in hundredths = (200 |n| + d) div (2 d)
    q = F.call_function("div", (F.abs(n) * 200 + d).cast("decimal(38,0)"), (d * 2).cast("decimal(38,0)"))
    hundredths = F.signum(n).cast("long") * q
    return F.when(d != 0, (hundredths.cast("decimal(20,0)") / 100).try_cast("decimal(10,2)"))


def point_accuracy(actual: Column, pred: Column) -> Column:
    """``1 - |actual - pred| / actual``; null when a side is null or actual is 0."""
    return ratio_hundredths(actual - absolute_error(actual, pred), actual)


def weighted_accuracy(abs_error_sum: Column, actual_sum: Column) -> Column:
    """``1 - abs_error_sum / actual_sum`` (one minus WMAPE); null when actual_sum is 0."""
    return ratio_hundredths(actual_sum - abs_error_sum, actual_sum)
