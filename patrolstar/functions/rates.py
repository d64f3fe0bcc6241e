"""Counting and rate expressions shared by the reports.

Rates are doubles.  Division goes through `try_divide`, so an empty
denominator gives NULL instead of an error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_true(cond: Column) -> Column:
    """Number of rows where `cond` is true; false and NULL add nothing."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def percent(part: Column, whole: Column) -> Column:
    """part * 100 / whole as an unrounded double; NULL when whole is 0."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def round_half_up_2(part: Column, whole: Column) -> Column:
    """part * 100 / whole rounded half up to two places, exactly.

    Computed on integers as floor((part*20000 + whole) / (2*whole)) / 100 so
    that 201 of 20,000 gives 1.01 with no binary rounding on the way.
    """
    k, n = part.cast("bigint"), whole.cast("bigint")
    scaled = F.floor(F.try_divide((k * F.lit(20000) + n).cast("decimal(38,0)"),
                                  (n * F.lit(2)).cast("decimal(38,0)")))
    return F.try_divide(scaled.cast("double"), F.lit(100.0))


def share_pct(part: Column, whole: Column) -> Column:
    """Alias of `percent` for shares of a total."""
    return percent(part, whole)
