"""Stored warehouse: build all seven tables, query them with SQL, refresh seasons.

Tables live in one database (a fresh one per build unless named). Each table
is replaced whole in one catalog step, so a build that stops midway leaves
every table either as before or fully rewritten, and a rerun converges to the
same seven tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoopstack.plans import award_dataset as ad
from hoopstack.plans import warehouse as wh
from hoopstack.sources.catalog import (DEFAULT_FORMAT, fresh_database, overwrite_table, quote, read_version,
                                       table_versions)
from hoopstack.sources.files import OUTCOMES, ingest_csv_checked, side_by_side
from hoopstack.sources.raw import RawTables
from hoopstack.sources.workspace import scratch_path

# Raw columns each builder reads, so scans select them by name.
_RAW_COLUMNS = {
    "team_summaries": ["season", "lg", "team", "abbreviation", "playoffs", "age", "w", "l", "pw", "pl"]
    + [raw for raw, _ in wh.TEAM_SEASON_MEASURES[1:]],
    "team_abbrevs": ["season", "lg", "team", "abbreviation"],
    "player_careers": ["player_id", "player", "hof"],
}


def _fact_columns(spec: wh.FactSpec) -> list[str]:
    return sorted({"tm", "season", "g"} | {raw for raw, _, _ in spec.columns})


def build_warehouse(raw: RawTables, database: str | None = None, fmt: str = DEFAULT_FORMAT,
                    parallel_writes: int = 4) -> tuple[str, DataFrame]:
    """Read the seven raw tables by column name and store the seven warehouse tables.

    The team lookup is computed once and shared by the four player facts.
    Returns the database and one row per stored table with its row count.
    """
    spark = raw.spark
    database = database or fresh_database(spark)
    team = wh.build_team_tables(
        raw.team_summaries.select(*_RAW_COLUMNS["team_summaries"]),
        raw.team_abbrevs.select(*_RAW_COLUMNS["team_abbrevs"]),
    )
    award_cols = sorted({"tm", "season"} | {r for r, _, _ in wh.AWARD_SPEC.columns})
    tables = {
        wh.TEAMS: team.teams,
        wh.TEAM_SEASON_STATS: team.team_season_stats,
        wh.PLAYERS: wh.build_players(raw.player_careers.select(*_RAW_COLUMNS["player_careers"])),
        wh.AWARD_SHARE: wh.build_award_shares(raw.award_shares.select(*award_cols), team.lookup),
        wh.ADVANCED_STATS: wh.build_advanced_stats(
            raw.player_advanced.select(*_fact_columns(wh.ADVANCED_SPEC)), team.lookup),
        wh.PLAYER_SEASON_STATS: wh.build_player_season_stats(
            raw.player_per_game.select(*_fact_columns(wh.PER_GAME_SPEC)), team.lookup),
        wh.PLAY_BY_PLAY_STATS: wh.build_play_by_play_stats(
            raw.player_play_by_play.select(*_fact_columns(wh.PLAY_BY_PLAY_SPEC)), team.lookup),
    }
    # The seven writes are independent Spark jobs; submitting them together
    # keeps the cluster busy while small tables finish. Each table is still
    # swapped in on its own, and the first failure is raised after all
    # writes have settled.
    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        futures = [pool.submit(overwrite_table, df, f"{database}.{name}", fmt) for name, df in tables.items()]
    for future in futures:
        future.result()
    return database, stored_row_counts(spark, database)


def stored_row_counts(spark: SparkSession, database: str) -> DataFrame:
    """One row per warehouse table: lower-case name and stored row count."""
    counts = [spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name in wh.WAREHOUSE_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# The award dataset over the stored tables. Each club season is described once,
# stints take on the description of their club, and the rated stints gather
# what else is known of them. Ratings and club are required, the rest is not.
AWARD_DATASET_QUERY = """
SELECT rating.*,
       played.PointsPerGame, played.GamesPlayed, played.GamesStarted, played.MinutesPerGame,
       played.TeamGamesPlayed, played.League, played.WinPercentage, played.AverageMarginOfVictory, played.NetRating,
       floor_time.OnCourtPlusMinusPer100Poss, floor_time.NetPlusMinutPer100Poss, floor_time.PointsGeneratedByAssitsPerGame,
       vote.Award, vote.Share, vote.WonAward
FROM {db}.playerseasonadvancedstats AS rating
INNER JOIN (
    SELECT stint.*, club.League, club.TeamGamesPlayed, club.WinPercentage, club.AverageMarginOfVictory, club.NetRating
    FROM (
        SELECT TeamId, record.Season, names.League, record.GamesPlayed AS TeamGamesPlayed,
               ROUND(try_divide(record.Wins, record.GamesPlayed), 2) AS WinPercentage,
               record.AverageMarginOfVictory, record.NetRating
        FROM {db}.teams AS names INNER JOIN {db}.teamseasonstats AS record USING (TeamId)
    ) AS club
    INNER JOIN {db}.playerseasonstats AS stint USING (TeamId, Season)
) AS played USING (PlayerId, Season, TeamId)
LEFT JOIN {db}.playerseasonawardshare AS vote USING (PlayerId, Season, TeamId)
LEFT JOIN {db}.playerseasonplaybyplaystats AS floor_time USING (PlayerId, Season, TeamId)
"""


def award_dataset_from_tables(spark: SparkSession, database: str,
                              rules: ad.Eligibility = ad.Eligibility()) -> DataFrame:
    """The award dataset from the stored tables: SQL, then filter, label and fill."""
    joined = spark.sql(AWARD_DATASET_QUERY.format(db=quote(database)))
    eligible = joined.filter(
        rules.role()
        & (F.try_divide(F.col("GamesPlayed"), F.col("TeamGamesPlayed")) >= F.lit(rules.min_games_ratio))
        & (F.col("League") == F.lit(rules.league))
    )
    return ad.label_rows(eligible).select(*ad.DATASET_COLUMNS)


def ingest_raw_files(spark: SparkSession, files: Mapping[str, str], schemas: Mapping[str, StructType]) -> DataFrame:
    """Load each named CSV file by its declared types and count what became of its records.

    Good and damaged records are stored in the work folder (see
    :func:`hoopstack.sources.files.ingest_csv_checked`). Returns ``table_name``,
    ``outcome`` (``good``, or why records were set aside) and ``records``, with
    four rows for each file.
    """
    folders = [scratch_path(spark, f"ingested-{name}") for name in files]
    ingested = side_by_side(
        lambda name, folder: ingest_csv_checked(spark, files[name], schemas[name], folder), files, folders)
    rows = [(name, outcome, loaded.counts[outcome])
            for name, loaded in zip(files, ingested, strict=True) for outcome in OUTCOMES]
    return spark.createDataFrame(rows, "table_name string, outcome string, records long")


def season_versions(spark: SparkSession, table: str) -> DataFrame:
    """One row per version of a stored table with a ``Season``: its rows, last season and origin."""
    rows = []
    for version in table_versions(spark, table):
        rows.append(read_version(spark, table, version.number).agg(
            F.lit(version.number).cast("int").alias("version"),
            F.count(F.lit(1)).alias("row_count"),
            F.max("Season").alias("last_season"),
            F.lit(version.restored_from).cast("int").alias("restored_from"),
            F.lit(version.is_current).alias("is_current"),
        ))
    return reduce(DataFrame.unionByName, rows)


def store_by_season(df: DataFrame, table: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Store ``df`` as a table partitioned by ``Season``."""
    overwrite_table(df, table, fmt, partition_by=["Season"])


def replace_seasons(batch: DataFrame, table: str) -> DataFrame:
    """Replace, one season at a time, every season present in ``batch``.

    Seasons absent from the batch are left as stored; a season present in
    the batch holds exactly the batch's rows for it afterwards, so running
    the same refresh twice changes nothing. The batch is staged once in the
    work folder, and each season is one static partition overwrite.
    Returns the table, columns in stored order.
    """
    spark = batch.sparkSession
    stored = spark.table(table)
    partition_cols = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    if partition_cols != ["Season"]:
        raise ValueError(f"Table {table} must be partitioned by Season, not {partition_cols}")
    staged_path = scratch_path(spark, "season-batch")
    batch.select(*stored.columns).write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    data_cols = ", ".join(f"`{c}`" for c in stored.columns if c != "Season")
    seasons = sorted(r[0] for r in staged.select("Season").distinct().collect() if r[0] is not None)
    for season in seasons:
        spark.sql(
            f"INSERT OVERWRITE TABLE {quote(table)} PARTITION (Season = {int(season)}) "
            f"SELECT {data_cols} FROM {{batch}} WHERE Season = {int(season)}",
            batch=staged,
        )
    return spark.table(table)


# --------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect over the raw tables), used by the tests.


# Each stored table, after the shared definitions of ``MATCHED_TEAMS_SQL``.
TABLE_BODIES = {
    wh.TEAMS: "SELECT * FROM teams",
    wh.TEAM_SEASON_STATS: "SELECT * FROM team_seasons",
    wh.PLAYERS: wh.PLAYERS_SQL,
    wh.AWARD_SHARE: wh.AWARD_SHARES_BODY,
    wh.ADVANCED_STATS: wh.ADVANCED_STATS_BODY,
    wh.PLAYER_SEASON_STATS: wh.PLAYER_SEASON_STATS_BODY,
    wh.PLAY_BY_PLAY_STATS: wh.PLAY_BY_PLAY_STATS_BODY,
}


def _stored_counts_sql() -> str:
    parts = [f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({body})) AS row_count"
             for name, body in TABLE_BODIES.items()]
    return "WITH " + wh.MATCHED_TEAMS_SQL + "\n" + "\nUNION ALL\n".join(parts)


STORED_COUNTS_SQL = _stored_counts_sql()

LIST_TABLES_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{name}', false)" for name in wh.WAREHOUSE_TABLES) + ") AS t(table_name, is_temporary)"
