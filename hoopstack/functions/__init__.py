"""Column expressions shared by the warehouse build and the reports.

Every helper returns a ``pyspark.sql.Column`` built only from Spark's
built-in functions, so it stays inside whole-stage code generation and
behaves the same with ANSI mode on or off.
"""

from hoopstack.functions.casts import (
    lenient_float,
    lenient_short,
    na_to_null,
    parse_decimal,
    DECIMAL_TEXT,
)
from hoopstack.functions.keys import hex_surrogate_key
from hoopstack.functions.math import rounded_ratio, ratio, sum_of_counts
from hoopstack.functions.text import normalize_award

__all__ = [
    "DECIMAL_TEXT",
    "hex_surrogate_key",
    "lenient_float",
    "lenient_short",
    "na_to_null",
    "normalize_award",
    "parse_decimal",
    "ratio",
    "rounded_ratio",
    "sum_of_counts",
]
