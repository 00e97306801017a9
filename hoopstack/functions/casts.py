"""Lenient casts for raw statistics text.

Raw measures arrive as strings whenever the source file holds the text
``NA`` for a missing value. These casts turn such text, and anything else
that is not a number in range, into NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker for a missing value in the raw statistics files.
MISSING_TEXT = "NA"

# A plain decimal number: optional sign, digits, optional fraction, optional
# exponent, and no blanks.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_to_null(c: Column | str) -> Column:
    """The value, or NULL where it is exactly the missing-value text."""
    c = _col(c)
    return F.when(c == F.lit(MISSING_TEXT), F.lit(None)).otherwise(c)


def lenient_float(c: Column | str) -> Column:
    """32-bit float; 'NA' and unparseable text become NULL."""
    return _col(c).try_cast("float")


def lenient_short(c: Column | str) -> Column:
    """16-bit integer; NULL when not a number in range.

    Decimal text and doubles are truncated toward zero.
    """
    return _col(c).try_cast("double").try_cast("smallint")


def parse_decimal(c: Column | str) -> Column:
    """A string measure read as a double, or NULL unless it is a plain decimal.

    Numeric columns pass through as doubles.
    """
    c = _col(c)
    return F.when(c.cast("string").rlike(DECIMAL_TEXT), c.cast("string").try_cast("double"))
