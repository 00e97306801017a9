"""Arithmetic on raw counts that never fails on bad input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """True division as a double; NULL on a NULL or zero divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def rounded_ratio(numerator: Column | str, denominator: Column | str, places: int = 2) -> Column:
    """True division rounded half away from zero; NULL on a NULL or zero divisor."""
    return F.round(ratio(numerator, denominator), places)


def sum_of_counts(a: Column | str, b: Column | str) -> Column:
    """Sum of two 16-bit counts; NULL if either is NULL or the sum leaves the range."""
    return F.try_add(_col(a), _col(b)).try_cast("smallint")
