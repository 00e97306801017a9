"""The labelled award dataset: one row per eligible stint and award vote.

Per-game stats are joined to the team context first (a small, broadcast
side), so the eligibility filter runs before any shuffle. The surviving
stints then meet advanced stats, play-by-play stats and award votes on the
stint key ``(PlayerId, Season, TeamId)``; all three shuffled joins share
that hash partitioning, so Spark exchanges each side once.

Semantics kept on purpose:

* Advanced stats, team season and team are inner joins; play-by-play and
  award votes are optional (left joins).
* Award votes are not restricted to one award: a stint with votes for
  ``k`` awards gives ``k`` rows. ``Share`` is kept only for the label award
  and is 0.0 otherwise; ``Award`` and ``WonAward`` are not masked.
* Thresholds are inclusive and ratios unrounded. A NULL or zero divisor
  drops the row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopstack.functions import ratio, rounded_ratio
from hoopstack.operators.joins import bounded_broadcast
from hoopstack.plans.warehouse import ADVANCED_SPEC, STINT_KEY

# The award whose vote share is the learning label.
LABEL_AWARD = "nba mvp"


@dataclass(frozen=True)
class Eligibility:
    """Who counts as a candidate: by default a regular starter with real minutes.

    A limit of None is not applied. ``below_start_ratio`` picks reserves: those
    who started less than this share of their games.
    """

    min_minutes_per_game: float | None = 20.0
    min_start_ratio: float | None = 0.5
    min_games_ratio: float = 0.5
    league: str = "NBA"
    below_start_ratio: float | None = None

    def role(self) -> Column:
        """The conditions on minutes and starts alone."""
        starts = ratio("GamesStarted", "GamesPlayed")
        limits = (
            (self.min_minutes_per_game, F.col("MinutesPerGame").__ge__),
            (self.min_start_ratio, starts.__ge__),
            (self.below_start_ratio, starts.__lt__),
        )
        met = F.lit(True)
        for limit, compare in limits:
            if limit is not None:
                met = met & compare(F.lit(limit))
        return met


ADVANCED_COLUMNS = [out for _, out, _ in ADVANCED_SPEC.columns]
DATASET_COLUMNS = (
    ADVANCED_COLUMNS[:2] + ["TeamId"] + ADVANCED_COLUMNS[2:]
    + ["PointsPerGame", "GamesPlayed", "GamesStarted", "MinutesPerGame",
       "OnCourtPlusMinusPer100Poss", "NetPlusMinutPer100Poss", "PointsGeneratedByAssitsPerGame",
       "TeamGamesPlayed", "League", "WinPercentage", "AverageMarginOfVictory", "NetRating",
       "Share", "Award", "WonAward"]
)


def team_context(team_season_stats: DataFrame, teams: DataFrame) -> DataFrame:
    """Team games, league, win percentage, margin and net rating per team season.

    Inner join on ``TeamId``: a key with two team names doubles the season.
    """
    dim = bounded_broadcast(teams.select("TeamId", "League"))
    return team_season_stats.join(dim, "TeamId", "inner").select(
        "TeamId",
        "Season",
        F.col("GamesPlayed").alias("TeamGamesPlayed"),
        "League",
        rounded_ratio("Wins", "GamesPlayed").alias("WinPercentage"),
        "AverageMarginOfVictory",
        "NetRating",
    )


def eligible_stints(player_season_stats: DataFrame, context: DataFrame,
                    rules: Eligibility = Eligibility()) -> DataFrame:
    """Per-game stint rows with team context that pass the eligibility rules."""
    stats = player_season_stats.select(
        *STINT_KEY, "PointsPerGame", "GamesPlayed", "GamesStarted", "MinutesPerGame")
    joined = stats.join(bounded_broadcast(context), ["TeamId", "Season"], "inner")
    return joined.filter(
        rules.role()
        & (ratio("GamesPlayed", "TeamGamesPlayed") >= F.lit(rules.min_games_ratio))
        & (F.col("League") == F.lit(rules.league))
    )


def label_rows(df: DataFrame, label_award: str = LABEL_AWARD) -> DataFrame:
    """Share only for the label award, else 0.0; a missing winner flag is false."""
    share = F.when(F.col("Award") == F.lit(label_award), F.col("Share"))
    return df.withColumns({
        "Share": F.coalesce(share, F.lit(0.0)).cast("float"),
        "WonAward": F.coalesce(F.col("WonAward"), F.lit(False)),
    })


def measured_stints(
    player_season_stats: DataFrame,
    advanced_stats: DataFrame,
    play_by_play_stats: DataFrame,
    team_season_stats: DataFrame,
    teams: DataFrame,
    rules: Eligibility = Eligibility(),
) -> DataFrame:
    """Eligible stints with all their measures, before any award votes."""
    key = list(STINT_KEY)
    base = eligible_stints(player_season_stats, team_context(team_season_stats, teams), rules)
    pbp = play_by_play_stats.select(
        *key, "OnCourtPlusMinusPer100Poss", "NetPlusMinutPer100Poss", "PointsGeneratedByAssitsPerGame")
    return base.join(advanced_stats, key, "inner").join(pbp, key, "left")


def with_votes(stints: DataFrame, award_shares: DataFrame, label_award: str = LABEL_AWARD,
               target_award_only: bool = False) -> DataFrame:
    """Measured stints with their award votes: the 38 columns of the dataset.

    With ``target_award_only`` award votes are limited to ``label_award``
    before the join, so other awards add no rows.
    """
    votes = award_shares.select(*STINT_KEY, "Share", "Award", "WonAward")
    if target_award_only:
        votes = votes.filter(F.col("Award") == F.lit(label_award))
    return label_rows(stints.join(votes, list(STINT_KEY), "left"), label_award).select(*DATASET_COLUMNS)


def build_award_dataset(
    player_season_stats: DataFrame,
    advanced_stats: DataFrame,
    play_by_play_stats: DataFrame,
    team_season_stats: DataFrame,
    teams: DataFrame,
    award_shares: DataFrame,
    *,
    rules: Eligibility = Eligibility(),
    label_award: str = LABEL_AWARD,
    target_award_only: bool = False,
) -> DataFrame:
    """The 38-column labelled dataset of eligible stints."""
    stints = measured_stints(
        player_season_stats, advanced_stats, play_by_play_stats, team_season_stats, teams, rules)
    return with_votes(stints, award_shares, label_award, target_award_only)


# --------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect over the raw tables), used by the tests.

def _dataset_sql(target_award_only: bool = False) -> str:
    from hoopstack.plans import warehouse as wh

    wanted = f"Award = '{LABEL_AWARD}'" if target_award_only else "true"
    return f"""
WITH {wh.MATCHED_TEAMS_SQL},
club AS (
    SELECT record.TeamId, record.Season, names.League, record.GamesPlayed AS TeamGamesPlayed,
           CASE WHEN record.GamesPlayed > 0
                THEN ((200 * record.Wins + record.GamesPlayed) // (2 * record.GamesPlayed)) / 100.0 END AS WinPercentage,
           record.AverageMarginOfVictory, record.NetRating
    FROM teams names JOIN team_seasons record USING (TeamId)
    WHERE names.League = 'NBA'
),
regulars AS (
    SELECT stint.*, club.* EXCLUDE (TeamId, Season)
    FROM ({wh.PLAYER_SEASON_STATS_BODY}) stint JOIN club USING (TeamId, Season)
    WHERE stint.MinutesPerGame >= 20 AND 2 * stint.GamesStarted >= stint.GamesPlayed
      AND stint.GamesPlayed > 0 AND 2 * stint.GamesPlayed >= club.TeamGamesPlayed AND club.TeamGamesPlayed > 0
)
SELECT rating.*, r.PointsPerGame, r.GamesPlayed, r.GamesStarted, r.MinutesPerGame,
       floor_time.OnCourtPlusMinusPer100Poss, floor_time.NetPlusMinutPer100Poss, floor_time.PointsGeneratedByAssitsPerGame,
       r.TeamGamesPlayed, r.League, r.WinPercentage, r.AverageMarginOfVictory, r.NetRating,
       CAST(IF(vote.Award = '{LABEL_AWARD}', COALESCE(vote.Share, 0), 0) AS FLOAT) AS Share,
       vote.Award, COALESCE(vote.WonAward, false) AS WonAward
FROM ({wh.ADVANCED_STATS_BODY}) rating
JOIN regulars r USING (PlayerId, Season, TeamId)
LEFT JOIN ({wh.PLAY_BY_PLAY_STATS_BODY}) floor_time USING (PlayerId, Season, TeamId)
LEFT JOIN (SELECT * FROM ({wh.AWARD_SHARES_BODY}) WHERE {wanted}) vote USING (PlayerId, Season, TeamId)
"""


AWARD_DATASET_SQL = _dataset_sql()
AWARD_DATASET_TARGET_ONLY_SQL = _dataset_sql(target_award_only=True)
