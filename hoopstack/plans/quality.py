"""Data checks on raw inputs and warehouse tables.

Each check returns the offending rows or a profile, computed with grouped
aggregates and anti/semi joins against small, size-checked sides. None of
them needs the whole of a table in one place.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from hoopstack.functions.casts import DECIMAL_TEXT, MISSING_TEXT, parse_decimal
from hoopstack.operators.cleaning import MULTI_TEAM
from hoopstack.operators.joins import bounded_broadcast
from hoopstack.plans.warehouse import STINT_KEY


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULL cells, 'NA' texts and numeric cells per table and column.

    One aggregate pass per table; the wide result row is unpivoted into one
    row per column.
    """
    frames = []
    for table, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("rows")]
        for i, field in enumerate(df.schema):
            c = F.col(field.name)
            aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
            if isinstance(field.dataType, StringType):
                aggs.append(F.count_if(c == F.lit(MISSING_TEXT)).alias(f"a{i}"))
                aggs.append(F.count_if(c.rlike(DECIMAL_TEXT)).alias(f"d{i}"))
            elif isinstance(field.dataType, NumericType):
                aggs.append(F.lit(0).cast("bigint").alias(f"a{i}"))
                aggs.append(F.count(c).alias(f"d{i}"))
            else:
                aggs.append(F.lit(0).cast("bigint").alias(f"a{i}"))
                aggs.append(F.lit(0).cast("bigint").alias(f"d{i}"))
        wide = df.agg(*aggs)
        columns = F.array(*[
            F.struct(F.lit(field.name).alias("column_name"),
                     F.col(f"n{i}").alias("null_count"),
                     F.col(f"a{i}").alias("na_count"),
                     F.col(f"d{i}").alias("numeric_count"))
            for i, field in enumerate(df.schema)
        ])
        frames.append(wide.select(F.lit(table).alias("table_name"), "rows",
                                  F.explode(columns).alias("c"))
                      .select("table_name", "c.column_name", "rows",
                              "c.null_count", "c.na_count", "c.numeric_count"))
    return _union_all(frames)


def duplicate_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows, repeats and distinct first-column values per table."""
    frames = []
    for table, df in tables.items():
        first = df.columns[0]
        frames.append(df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*df.columns)).alias("distinct_rows"),
            F.countDistinct(first).alias("distinct_first"),
        ).select(F.lit(table).alias("table_name"), "rows", "distinct_rows",
                 (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "distinct_first"))
    return _union_all(frames)


def unmatched_stints(player_per_game: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per-game rows the stint table loses: no team code, or a code and season
    that match no team season. Multi-team rows are dropped on purpose and are
    not listed."""
    keys = bounded_broadcast(lookup.select(
        F.col("TeamNameShort").alias("tm"), F.col("Season").alias("season")).distinct())
    rows = player_per_game.select("seas_id", "season", "player_id", "tm")
    missing = rows.filter(F.col("tm").isNull()).withColumn("reason", F.lit("missing team"))
    unknown = (rows.filter(F.col("tm") != F.lit(MULTI_TEAM))
               .join(keys, ["tm", "season"], "left_anti")
               .select("seas_id", "season", "player_id", "tm")
               .withColumn("reason", F.lit("unknown team season")))
    return missing.unionByName(unknown)


def duplicate_stints(player_season_stats: DataFrame) -> DataFrame:
    """Stint keys with more than one row, and how many distinct rows they hold."""
    return player_season_stats.groupBy(*STINT_KEY).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.struct(*player_season_stats.columns)).alias("distinct_rows"),
    ).filter(F.col("row_count") > 1)


def team_id_collisions(teams: DataFrame) -> DataFrame:
    """Team keys shared by two or more team rows, with their names."""
    return teams.groupBy("TeamId").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("TeamName")).alias("names"),
    ).filter(F.col("n_rows") >= 2)


def code_season_conflicts(lookup: DataFrame) -> DataFrame:
    """(code, season) pairs with several lookup rows, with their team keys."""
    return lookup.groupBy("TeamNameShort", "Season").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("TeamId")).alias("team_ids"),
    ).filter(F.col("n_rows") >= 2)


def traded_totals_check(player_per_game: DataFrame) -> DataFrame:
    """Multi-team summary games against the sum of the player's team rows."""
    is_tot = F.col("tm") == F.lit(MULTI_TEAM)
    is_team = F.col("tm") != F.lit(MULTI_TEAM)
    stints = player_per_game.groupBy("player_id", "season", "seas_id", "tm").agg(F.max("g").alias("g"))
    per_stint = stints.groupBy("player_id", "season", "seas_id").agg(
        F.max(F.when(is_tot, F.col("g"))).alias("tot_g"),
        F.count_if(is_tot).alias("tot_rows"),
        F.max(F.when(is_team, F.col("g"))).alias("team_g"),
        F.count_if(is_team).alias("team_rows"),
    )
    seasons = per_stint.groupBy("player_id", "season").agg(
        F.sum("tot_rows").alias("_tot_rows"),
        F.max("tot_g").alias("tot_games"),
        F.coalesce(F.sum("team_g"), F.lit(0)).cast("bigint").alias("team_games"),
        F.count_if(F.col("team_rows") > 0).alias("team_stints"),
    ).filter(F.col("_tot_rows") > 0)
    return seasons.select(
        "player_id", "season", F.col("tot_games").cast("bigint"), "team_games", "team_stints",
        (F.col("tot_games") == F.col("team_games")).alias("consistent"))


def orphan_award_rows(award_shares: DataFrame, lookup: DataFrame) -> DataFrame:
    """Award rows that do not reach the award table, with the first reason that applies.

    A row reaches the table exactly when its code and season match a lookup
    row, so every other row is a multi-team row, has no code, or names an
    unknown team season.
    """
    keys = bounded_broadcast(lookup.select(
        F.col("TeamNameShort").alias("tm"), F.col("Season").alias("season")).distinct())
    votes = award_shares.select("season", "award", "player_id", "seas_id", "tm")
    orphans = votes.join(keys, ["tm", "season"], "left_anti")
    reason = (
        F.when(F.col("tm") == F.lit(MULTI_TEAM), "multi-team")
        .when(F.col("tm").isNull(), "missing team")
        .otherwise("unknown team season")
    )
    return orphans.select("season", "award", "player_id", "seas_id", "tm", reason.alias("reason"))


def position_share_check(player_play_by_play: DataFrame, margin: float = 5.0) -> DataFrame:
    """Play-by-play rows whose five position shares are off 100 by more than ``margin``."""
    shares = [parse_decimal(c) for c in ("pg_percent", "sg_percent", "sf_percent", "pf_percent", "c_percent")]
    total = shares[0] + shares[1] + shares[2] + shares[3] + shares[4]
    return (player_play_by_play.select("seas_id", "season", "player_id", "tm", total.alias("total"))
            .filter(F.abs(F.col("total") - F.lit(100.0)) > F.lit(margin)))


def team_record_check(player_season_stats: DataFrame, team_season_stats: DataFrame) -> DataFrame:
    """Team seasons where a player played more games than the team did."""
    players = player_season_stats.groupBy("TeamId", "Season").agg(
        F.max("GamesPlayed").alias("max_player_games"))
    teams = team_season_stats.groupBy("TeamId", "Season").agg(F.max("GamesPlayed").alias("team_games"))
    return (teams.join(players, ["TeamId", "Season"], "inner")
            .filter(F.col("max_player_games") > F.col("team_games"))
            .select("TeamId", "Season", "team_games", "max_player_games"))


# --------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect over the raw tables), used by the tests.


def _warehouse_sql(select: str) -> str:
    from hoopstack.plans import warehouse as wh

    return "WITH " + wh.MATCHED_TEAMS_SQL + ", pst AS (" + wh.PLAYER_SEASON_STATS_BODY + ")" + select


QUARANTINE_SQL = _warehouse_sql("""
SELECT seas_id, season, player_id, tm, 'missing team' AS reason FROM player_per_game WHERE tm IS NULL
UNION ALL
SELECT seas_id, season, player_id, tm, 'unknown team season' FROM player_per_game p
WHERE tm <> 'TOT' AND NOT EXISTS (SELECT 1 FROM lookup l WHERE l.TeamNameShort = p.tm AND l.Season = p.season)
""")

DUPLICATE_STINTS_SQL = _warehouse_sql("""
SELECT PlayerId, Season, TeamId, count(*) AS row_count, count(DISTINCT pst) AS distinct_rows
FROM pst GROUP BY PlayerId, Season, TeamId HAVING count(*) > 1
""")

TEAM_ID_COLLISIONS_SQL = _warehouse_sql("""
SELECT TeamId, count(*) AS n_rows, list_sort(list(DISTINCT TeamName)) AS names
FROM teams GROUP BY TeamId HAVING count(*) >= 2
""")

CODE_SEASON_CONFLICTS_SQL = _warehouse_sql("""
SELECT TeamNameShort, Season, count(*) AS n_rows, list_sort(list(DISTINCT TeamId)) AS team_ids
FROM lookup GROUP BY TeamNameShort, Season HAVING count(*) >= 2
""")

TRADED_TOTALS_SQL = """
WITH tot AS (SELECT player_id, season, max(g) AS tot_games FROM player_per_game WHERE tm = 'TOT' GROUP BY ALL),
team AS (SELECT player_id, season, seas_id, max(g) AS g FROM player_per_game WHERE tm <> 'TOT' GROUP BY ALL),
sums AS (SELECT player_id, season, CAST(sum(g) AS BIGINT) AS team_games, count(*) AS team_stints
         FROM team GROUP BY ALL)
SELECT tot.player_id, tot.season, tot.tot_games, coalesce(team_games, 0) AS team_games,
       coalesce(team_stints, 0) AS team_stints, tot.tot_games = coalesce(team_games, 0) AS consistent
FROM tot LEFT JOIN sums USING (player_id, season)
"""

ORPHAN_AWARD_ROWS_SQL = _warehouse_sql("""
SELECT season, award, player_id, seas_id, tm,
       CASE WHEN tm = 'TOT' THEN 'multi-team' WHEN tm IS NULL THEN 'missing team'
            ELSE 'unknown team season' END AS reason
FROM award_shares a
WHERE NOT EXISTS (SELECT 1 FROM lookup l WHERE l.TeamNameShort = a.tm AND l.Season = a.season)
""")


def _dec(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
            f"THEN CAST({col} AS DOUBLE) END")


POSITION_SHARE_CHECK_SQL = """
SELECT * FROM (
    SELECT seas_id, season, player_id, tm, """ + " + ".join(
    _dec(c) for c in ("pg_percent", "sg_percent", "sf_percent", "pf_percent", "c_percent")) + """ AS total
    FROM player_play_by_play) WHERE abs(total - 100) > 5
"""

TEAM_RECORD_CHECK_SQL = _warehouse_sql("""
, p AS (SELECT TeamId, Season, max(GamesPlayed) AS max_player_games FROM pst GROUP BY ALL),
t AS (SELECT TeamId, Season, max(GamesPlayed) AS team_games FROM team_seasons GROUP BY ALL)
SELECT TeamId, Season, team_games, max_player_games FROM t JOIN p USING (TeamId, Season)
WHERE max_player_games > team_games
""")


def profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    """Expected-result SQL of :func:`profile_columns` for one table, given
    (column, kind) pairs where kind is 'string', 'numeric' or 'boolean'."""
    parts = []
    for name, kind in columns:
        na = f"count(*) FILTER (WHERE {name} = 'NA')" if kind == "string" else "0"
        if kind == "string":
            num = (f"count(*) FILTER (WHERE regexp_full_match({name}, "
                   f"'[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?'))")
        elif kind == "numeric":
            num = f"count({name})"
        else:
            num = "0"
        parts.append(f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS rows, "
                     f"count(*) FILTER (WHERE {name} IS NULL) AS null_count, "
                     f"CAST({na} AS BIGINT) AS na_count, CAST({num} AS BIGINT) AS numeric_count FROM {table}")
    return "\nUNION ALL\n".join(parts)


def duplicate_counts_sql(table: str, first_column: str) -> str:
    """Expected-result SQL of :func:`duplicate_counts` for one table."""
    return (f"SELECT '{table}' AS table_name, count(*) AS rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows, "
            f"count(DISTINCT {first_column}) AS distinct_first FROM {table}")


def _kind(dtype: str) -> str:
    if dtype == "string":
        return "string"
    if dtype == "boolean":
        return "boolean"
    return "numeric"


def raw_profile_sql(tables) -> str:
    """Expected-result SQL of the column profile of the named raw tables."""
    from hoopstack.sources.raw import declared_columns

    return "\nUNION ALL\n".join(
        profile_sql(t, [(c, _kind(d)) for c, d in declared_columns(t)]) for t in tables)


def raw_duplicate_counts_sql(tables) -> str:
    """Expected-result SQL of the duplicate counts of the named raw tables."""
    from hoopstack.sources.raw import declared_columns

    return "\nUNION ALL\n".join(duplicate_counts_sql(t, declared_columns(t)[0][0]) for t in tables)
