"""Row filters and whole-table casts for raw statistics."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hoopstack.functions.casts import MISSING_TEXT

# Marker rows that hold pre-aggregated values rather than one team or stint.
LEAGUE_AVERAGE = "League Average"
MULTI_TEAM = "TOT"

# Columns that keep their string type when string measures become floats.
KEY_COLUMNS = ("Season", "PlayerId", "TeamId", "Award")


def exclude_summary_rows(df: DataFrame, column: str, marker: str) -> DataFrame:
    """Drop rows whose ``column`` equals ``marker`` or is NULL."""
    return df.filter(F.col(column) != F.lit(marker))


def sentinel_to_null(df: DataFrame, sentinel: str = MISSING_TEXT) -> DataFrame:
    """Replace cells exactly equal to ``sentinel`` with NULL in every string column."""
    return df.select([
        F.when(F.col(f.name) == F.lit(sentinel), F.lit(None).cast("string"))
        .otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema
    ])


def cast_strings_to_float(df: DataFrame, keep: Iterable[str] = KEY_COLUMNS) -> DataFrame:
    """Every string column except ``keep`` becomes a 32-bit float; bad text is NULL."""
    keep = set(keep)
    return df.select([
        F.col(f.name).try_cast("float").alias(f.name)
        if isinstance(f.dataType, StringType) and f.name not in keep else F.col(f.name)
        for f in df.schema
    ])


def fill_nulls(df: DataFrame, values: dict) -> DataFrame:
    """Fill NULLs per column, keeping each column's type."""
    return df.fillna(values)
