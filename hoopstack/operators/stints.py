"""Stint-level clean-up: copies of one stint, and each player's whole-season row.

A stint is one player on one team in one season and has a row id,
``seas_id``. The raw files repeat some stints and correct others with a
late copy, and a traded player has one multi-team summary row (``TOT``)
besides one row per team. Everything here is a grouped aggregate, so Spark
combines partial results on the map side and a hot key never gathers its
rows into one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopstack.operators.cleaning import MULTI_TEAM

STINT_ID = "seas_id"
STINT_LABELS = ("seas_id", "player_id", "season", "tm")


def collapse_copies(df: DataFrame, values: Mapping[str, Column],
                    keys: Iterable[str] = STINT_LABELS) -> DataFrame:
    """One row per stint id: ``keys`` plus one aggregate per output column.

    ``values`` maps output names to aggregate expressions, for example
    ``{"g": F.max("g")}`` to keep the largest games count among copies.
    """
    return df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in values.items()])


def whole_season_rows(stints: DataFrame, value_columns: Iterable[str]) -> DataFrame:
    """Each player's whole-season row per season, from one-row-per-stint input.

    The whole-season row is the ``TOT`` row when the player's ``TOT`` rows
    that season share one stint id. Without a ``TOT`` row it is the team row
    when the team rows share one stint id. Otherwise the player has none.
    Returns ``player_id``, ``season``, ``seas_id``, ``tm`` and the value columns.
    """
    value_columns = list(value_columns)
    row = F.struct(*[F.col(c) for c in ["seas_id", "tm", *value_columns]])
    is_tot = F.col("tm") == F.lit(MULTI_TEAM)
    grouped = stints.groupBy("player_id", "season").agg(
        F.countDistinct(F.when(is_tot, F.col("seas_id"))).alias("_tot_ids"),
        F.count(F.when(is_tot, F.lit(1))).alias("_tot_rows"),
        F.countDistinct(F.when(~is_tot, F.col("seas_id"))).alias("_team_ids"),
        F.max(F.when(is_tot, row)).alias("_tot"),
        F.max(F.when(~is_tot, row)).alias("_team"),
    )
    chosen = (
        F.when(F.col("_tot_rows") > 0,
               F.when(F.col("_tot_ids") == 1, F.col("_tot")))
        .when(F.col("_team_ids") == 1, F.col("_team"))
    )
    return (
        grouped.select("player_id", "season", chosen.alias("_row"))
        .filter(F.col("_row").isNotNull())
        .select("player_id", "season", "_row.*")
    )
