"""Shares and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct(numerator: Column, denominator: Column) -> Column:
    """``numerator * 100 / denominator`` in double precision, rounded to two
    decimals with halves away from zero.

    The share is scaled to hundredths, rounded to a whole number and scaled
    back, which matches the usual SQL ``round(x, 2)`` on doubles for ratios
    whose exact decimal value ends in a half.
    """
    share = numerator.cast("double") * F.lit(100.0) / denominator.cast("double")
    return F.round(share * F.lit(100.0), 0) / F.lit(100.0)
