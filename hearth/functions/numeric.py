"""Exact decimal rounding for reported figures.

Doubles cannot hold most two-place decimals, so rounding a double half-up is
unreliable at the last digit. These helpers round on DECIMAL values instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up(value: Column, places: int) -> Column:
    """Round half away from zero on the shortest decimal text of a double."""
    return F.round(value.cast("string").try_cast("decimal(38,18)"), places).cast("double")


def ratio_half_up(numerator: Column, denominator: int, places: int) -> Column:
    """``numerator / denominator`` for integral values, rounded half-up exactly."""
    # decimal(20,0) / decimal(12,0) keeps 13 exact fractional digits before rounding
    num = numerator.cast("decimal(20,0)")
    return F.round(num / F.lit(denominator).cast("decimal(12,0)"), places).cast("double")


def micros_between(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)
