"""Audits of the warehouse: keys and references of its tables, and how joins multiply stints.

Both count rows by key and combine the counts. No fact table is joined to
another one, so rows that multiply in the real join cost nothing here.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopstack.functions import ratio
from hoopstack.operators.joins import bounded_broadcast
from hoopstack.plans import award_dataset as ad
from hoopstack.plans import warehouse as wh
from hoopstack.plans.store import TABLE_BODIES

# The columns that identify a row of each stored table.
TABLE_KEYS = {
    wh.TEAMS: ("TeamId",),
    wh.TEAM_SEASON_STATS: ("TeamId", "Season"),
    wh.PLAYERS: ("PlayerId",),
    wh.AWARD_SHARE: (*wh.STINT_KEY, "Award"),
    wh.ADVANCED_STATS: wh.STINT_KEY,
    wh.PLAYER_SEASON_STATS: wh.STINT_KEY,
    wh.PLAY_BY_PLAY_STATS: wh.STINT_KEY,
}


# Rows whose keys one task compares.
TASK_ROWS = 200_000


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def warehouse_integrity(spark: SparkSession, database: str) -> DataFrame:
    """One row per stored table: rows with a NULL or repeated key, and references to nothing.

    ``unknown_team_rows``, ``unknown_player_rows`` and ``unknown_stint_rows`` count
    rows whose team, player or stint is not in ``teams``, ``players`` or
    ``playerseasonstats``; a NULL part is unknown, and a table without the columns
    has NULL. Only the keys of rows move, once: those of a player meet in one task,
    and there are more tasks, not larger ones, for more rows.
    """
    names = ("PlayerId", "Season", "TeamId", "Award")
    rows = _union([
        spark.table(f"{database}.{table}").select(F.lit(table).alias("table_name"), *columns)
        for table, columns in TABLE_KEYS.items()])
    tasks = math.ceil(rows.count() / TASK_ROWS) or 1
    keys = rows.repartition(tasks, "PlayerId").groupBy("table_name", *names).agg(F.count(F.lit(1)).alias("rows"))

    def present(columns: Iterable[str]) -> Column:
        return reduce(lambda a, b: a & b, [F.col(name).isNotNull() for name in columns])

    has_key = reduce(lambda a, b: a | b, [
        (F.col("table_name") == table) & present(columns) for table, columns in TABLE_KEYS.items()])
    stints = keys.groupBy(*wh.STINT_KEY, "table_name").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(has_key, F.col("rows")).otherwise(0)).alias("keyed"),
        F.count(F.when(has_key, 1)).alias("distinct"),
    )

    def known(table: str, *columns: str) -> Column:
        """Whether the table has the row's values of ``columns``."""
        return F.max((F.col("table_name") == table) & present(columns)).over(Window.partitionBy(*columns))

    teams = bounded_broadcast(spark.table(f"{database}.{wh.TEAMS}").select("TeamId").distinct()
                              .dropna().withColumn("known_team", F.lit(True)))
    referred = stints.select(
        "*", known(wh.PLAYER_SEASON_STATS, *wh.STINT_KEY).alias("known_stint"), known(wh.PLAYERS, "PlayerId").alias("known_player"),
    ).join(teams, "TeamId", "left")

    def unknown(known: str) -> Column:
        return F.sum(F.when(~F.coalesce(known, F.lit(False)), F.col("rows")).otherwise(0))

    # Summed before the tables are listed, so that no table's keys meet in one task.
    totals = referred.groupBy("table_name").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.col("rows") - F.col("keyed")).alias("null_key_rows"),
        F.sum(F.col("keyed") - F.col("distinct")).alias("repeated_key_rows"),
        unknown("known_team").alias("unknown_team_rows"),
        unknown("known_player").alias("unknown_player_rows"),
        unknown("known_stint").alias("unknown_stint_rows"),
    )

    def count(name: str, *columns: str) -> Column:
        tables = [table for table, key in TABLE_KEYS.items() if {*columns} <= {*key}]
        return F.when(F.col("table_name").isin(tables), F.coalesce(name, F.lit(0))).alias(name)

    listed = spark.createDataFrame([(table,) for table in TABLE_KEYS], "table_name string")
    return listed.join(totals, "table_name", "left").select(
        "table_name", count("row_count"), count("null_key_rows"), count("repeated_key_rows"),
        count("unknown_team_rows", "TeamId"), count("unknown_player_rows", "PlayerId"),
        count("unknown_stint_rows", *wh.STINT_KEY))


def stint_accounts(player_season_stats: DataFrame, advanced_stats: DataFrame, play_by_play_stats: DataFrame,
                   team_season_stats: DataFrame, teams: DataFrame, award_shares: DataFrame,
                   rules: ad.Eligibility = ad.Eligibility()) -> DataFrame:
    """Why each stint is in the award dataset or not, and how many rows it has there.

    ``candidate_rows`` pairs the stint's per-game rows with the team rows that the
    dataset joins to them. The next four columns count the pairs that fail each
    rule (NULL fails; a pair may fail several; limits of None are met by all) and ``at_boundary`` the eligible
    ones with a measure exactly at its threshold. ``dataset_rows`` is the size of
    the join, worked out from the numbers of rows on each side.
    """
    key = list(wh.STINT_KEY)
    context = ad.team_context(team_season_stats, teams).select(
        "TeamId", "Season", "TeamGamesPlayed", "League", F.lit(1).alias("paired"))
    measures = (
        ("below_minutes", F.col("MinutesPerGame"), rules.min_minutes_per_game),
        ("below_starts", ratio("GamesStarted", "GamesPlayed"), rules.min_start_ratio),
        ("below_games", ratio("GamesPlayed", "TeamGamesPlayed"), rules.min_games_ratio),
    )
    measures = [measure for measure in measures if measure[2] is not None]
    passed = {name: F.lit(True) for name in ("below_minutes", "below_starts", "below_games")}
    passed |= {name: F.coalesce(measure >= F.lit(least), F.lit(False)) for name, measure, least in measures}
    passed["other_league"] = F.coalesce(F.col("League") == rules.league, F.lit(False))
    eligible = reduce(lambda a, b: a & b, passed.values())
    at_threshold = reduce(lambda a, b: a | b, [measure == F.lit(least) for _, measure, least in measures])
    is_pair = F.col("paired").isNotNull()

    def one_if(condition: Column) -> Column:
        return F.when(is_pair & condition, 1).otherwise(0)

    pairs = player_season_stats.join(bounded_broadcast(context), ["TeamId", "Season"], "left").select(
        *key, F.lit(1).alias("stint_rows"), one_if(F.lit(True)).alias("candidate_rows"),
        *[one_if(~condition).alias(name) for name, condition in passed.items()],
        one_if(eligible).alias("eligible_rows"), one_if(eligible & at_threshold).alias("at_boundary"))
    others = {"advanced_rows": advanced_stats, "play_by_play_rows": play_by_play_stats, "award_rows": award_shares}
    counted = [pairs, *[table.select(*key, F.lit(1).alias(name)) for name, table in others.items()]]
    names = [*pairs.columns[len(key) + 1:], *others]
    totals = _union(counted).groupBy(*key).agg(
        F.count("stint_rows").alias("stint_rows"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in names])
    optional = [F.greatest(F.col(name), F.lit(1)) for name in ("play_by_play_rows", "award_rows")]
    rows = F.col("eligible_rows") * F.col("advanced_rows") * optional[0] * optional[1]
    return totals.where(F.col("stint_rows") > 0).select(*key, *names, rows.alias("dataset_rows"))


# --------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect over the raw tables), used by the tests.


def _integrity_sql() -> str:
    stored = ",\n".join(f"stored_{name} AS ({body})" for name, body in TABLE_BODIES.items())
    references = (("unknown_team_rows", wh.TEAMS, ("TeamId",)), ("unknown_player_rows", wh.PLAYERS, ("PlayerId",)),
                  ("unknown_stint_rows", wh.PLAYER_SEASON_STATS, wh.STINT_KEY))
    parts = []
    for name, key in TABLE_KEYS.items():
        whole = " AND ".join(f"{column} IS NOT NULL" for column in key)
        unknown = [
            f"count(*) FILTER (WHERE NOT coalesce(({', '.join(columns)}) IN "
            f"(SELECT ({', '.join(columns)}) FROM stored_{target}), false)) AS {output}"
            if {*columns} <= {*key} else f"CAST(NULL AS BIGINT) AS {output}" for output, target, columns in references]
        parts.append(
            f"SELECT '{name}' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE NOT ({whole})) AS null_key_rows, "
            f"count(*) FILTER (WHERE {whole}) - count(DISTINCT ({', '.join(key)})) FILTER (WHERE {whole}) "
            f"AS repeated_key_rows, {', '.join(unknown)} FROM stored_{name}")
    return "WITH " + wh.MATCHED_TEAMS_SQL + ",\n" + stored + "\n" + "\nUNION ALL\n".join(parts)


INTEGRITY_SQL = _integrity_sql()

# The rows of the dataset are counted in the dataset itself.
STINT_ACCOUNTS_SQL = f"""
WITH {wh.MATCHED_TEAMS_SQL},
stints AS ({wh.PLAYER_SEASON_STATS_BODY}),
pairs AS (
    SELECT s.PlayerId, s.Season, s.TeamId, c.TeamId IS NOT NULL AS paired,
           coalesce(s.MinutesPerGame >= 20, false) AS enough_minutes,
           coalesce(2 * s.GamesStarted >= s.GamesPlayed AND s.GamesPlayed > 0, false) AS enough_starts,
           coalesce(2 * s.GamesPlayed >= c.GamesPlayed AND c.GamesPlayed > 0, false) AS enough_games,
           coalesce(c.League = 'NBA', false) AS in_league,
           s.MinutesPerGame = 20 OR 2 * s.GamesStarted = s.GamesPlayed OR 2 * s.GamesPlayed = c.GamesPlayed AS at_threshold
    FROM stints s LEFT JOIN (SELECT r.TeamId, r.Season, r.GamesPlayed, n.League FROM team_seasons r JOIN teams n USING (TeamId)) c
        ON c.TeamId = s.TeamId AND c.Season = s.Season
),
accounts AS (
    SELECT PlayerId, Season, TeamId, count(*) FILTER (WHERE paired) AS candidate_rows,
           count(*) FILTER (WHERE paired AND NOT enough_minutes) AS below_minutes,
           count(*) FILTER (WHERE paired AND NOT enough_starts) AS below_starts,
           count(*) FILTER (WHERE paired AND NOT enough_games) AS below_games,
           count(*) FILTER (WHERE paired AND NOT in_league) AS other_league,
           count(*) FILTER (WHERE enough_minutes AND enough_starts AND enough_games AND in_league) AS eligible_rows,
           count(*) FILTER (WHERE enough_minutes AND enough_starts AND enough_games AND in_league AND at_threshold) AS at_boundary
    FROM pairs GROUP BY ALL
),
advanced AS (SELECT PlayerId, Season, TeamId, count(*) AS n FROM ({wh.ADVANCED_STATS_BODY}) GROUP BY ALL),
play_by_play AS (SELECT PlayerId, Season, TeamId, count(*) AS n FROM ({wh.PLAY_BY_PLAY_STATS_BODY}) GROUP BY ALL),
votes AS (SELECT PlayerId, Season, TeamId, count(*) AS n FROM ({wh.AWARD_SHARES_BODY}) GROUP BY ALL),
dataset AS (SELECT PlayerId, Season, TeamId, count(*) AS n FROM ({ad.AWARD_DATASET_SQL}) GROUP BY ALL)
SELECT accounts.*, coalesce(advanced.n, 0) AS advanced_rows, coalesce(play_by_play.n, 0) AS play_by_play_rows,
       coalesce(votes.n, 0) AS award_rows, coalesce(dataset.n, 0) AS dataset_rows
FROM accounts LEFT JOIN advanced USING (PlayerId, Season, TeamId) LEFT JOIN play_by_play USING (PlayerId, Season, TeamId)
LEFT JOIN votes USING (PlayerId, Season, TeamId) LEFT JOIN dataset USING (PlayerId, Season, TeamId)
"""
