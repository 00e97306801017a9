"""One reporting row per player and season, with lists of teams and awards.

Advanced stats, per-game rows and award votes are gathered by a single grouping
of their union, so a player with several teams or votes never multiplies rows,
and each list holds only distinct entries while it is put together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopstack.functions import normalize_award, parse_decimal
from hoopstack.operators.cleaning import MULTI_TEAM
from hoopstack.plans.award_dataset import LABEL_AWARD


def player_season_profile(player_careers: DataFrame, player_advanced: DataFrame,
                          player_per_game: DataFrame, award_shares: DataFrame) -> DataFrame:
    """Teams, playing time, value and award votes of every player's whole season.

    A player's season is listed if it has a whole-season row, as
    :func:`hoopstack.operators.stints.whole_season_rows` defines it. Repeated
    rows change nothing. Lists are in binary order, and empty without entries.
    """
    key = ("player_id", "season")
    measures = F.struct(
        F.col("g").alias("games"), F.col("mp").alias("minutes"), F.col("ws").alias("win_shares"),
        parse_decimal("per").alias("per"), parse_decimal("vorp").alias("vorp"))
    stint = F.struct("seas_id", measures.alias("row"))
    is_total = F.col("tm") == MULTI_TEAM
    award = normalize_award("award")
    sources = (
        player_advanced.select(*key, F.when(is_total, stint).alias("total"), F.when(~is_total, stint).alias("part")),
        player_per_game.where(~is_total).select(*key, F.col("tm").alias("team")),
        award_shares.select(
            *key, award.alias("award"), F.when(F.col("winner"), award).alias("won"),
            F.when(award == LABEL_AWARD, F.col("share")).alias("share")),
    )
    gathered = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources).groupBy(*key).agg(
        F.max("total").alias("total"), F.min("total.seas_id").alias("first_total"),
        F.max("part").alias("part"), F.min("part.seas_id").alias("first_part"),
        *[F.sort_array(F.collect_set(column)).alias(name)
          for column, name in (("team", "teams"), ("award", "awards"), ("won", "awards_won"))],
        F.max("share").alias("mvp_share"),
    )
    # One stint id among all rows of a kind means that they are one row.
    whole = F.when(
        F.col("total").isNotNull(), F.when(F.col("total.seas_id") == F.col("first_total"), F.col("total"))
    ).when(F.col("part.seas_id") == F.col("first_part"), F.col("part"))
    players = player_careers.groupBy("player_id").agg(F.max(F.struct("player", "hof")).alias("career"))
    return (
        gathered.withColumn("whole", whole).where(F.col("whole").isNotNull())
        .join(players, "player_id", "left")
        .select(*key, "career.player", "career.hof", "teams", "whole.row.*", "awards", "awards_won", "mvp_share")
    )


# Expected-result SQL (DuckDB dialect over the raw tables), used by the tests.
PLAYER_SEASON_PROFILE_SQL = r"""
WITH stints AS (
    SELECT DISTINCT seas_id, player_id, season, tm, g, mp, ws,
           CASE WHEN regexp_full_match(per, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(per AS DOUBLE) END AS per,
           CASE WHEN regexp_full_match(vorp, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(vorp AS DOUBLE) END AS vorp
    FROM player_advanced
),
whole AS (
    SELECT * FROM stints
    WINDOW season_of_player AS (PARTITION BY player_id, season)
    QUALIFY CASE WHEN count(*) FILTER (WHERE tm = 'TOT') OVER season_of_player > 0
                 THEN tm = 'TOT' AND count(*) FILTER (WHERE tm = 'TOT') OVER season_of_player = 1
                 ELSE count(*) OVER season_of_player = 1 END
),
votes AS (SELECT player_id, season, lower(trim(award, ' ')) AS award, winner, share FROM award_shares)
SELECT player_id, season,
       (SELECT max(player) FROM player_careers c WHERE c.player_id = w.player_id) AS player,
       (SELECT bool_or(hof) FROM player_careers c WHERE c.player_id = w.player_id) AS hof,
       coalesce((SELECT list_sort(list(DISTINCT tm)) FROM player_per_game p
                 WHERE p.player_id = w.player_id AND p.season = w.season AND tm <> 'TOT'), []) AS teams,
       g AS games, mp AS minutes, ws AS win_shares, per, vorp,
       coalesce((SELECT list_sort(list(DISTINCT award)) FROM votes v
                 WHERE v.player_id = w.player_id AND v.season = w.season), []) AS awards,
       coalesce((SELECT list_sort(list(DISTINCT award)) FROM votes v
                 WHERE v.player_id = w.player_id AND v.season = w.season AND winner), []) AS awards_won,
       (SELECT max(share) FROM votes v
        WHERE v.player_id = w.player_id AND v.season = w.season AND award = 'nba mvp') AS mvp_share
FROM whole w
"""
