"""The basketball warehouse: two dimensions and five season-grain facts.

Raw statistics tables become seven managed tables:

========================== ======================================= ==========
table                      grain                                   builder
========================== ======================================= ==========
teams                      team name, canonical code, league       build_teams
teamseasonstats            team season                             build_team_season_stats
players                    raw career line                         build_players
playerseasonawardshare     stint and award                         build_award_shares
playerseasonadvancedstats  stint                                   build_advanced_stats
playerseasonstats          stint                                   build_player_season_stats
playerseasonplaybyplaystats stint                                  build_play_by_play_stats
========================== ======================================= ==========

Player facts get their surrogate ``TeamId`` from the team-season lookup, a
small table (team files have a fixed size) that is broadcast after a size
check, so the large player tables are never shuffled to attach it.

The four player facts are described as data: one spec per table listing
``(raw column, output column, kind)``. One builder serves them all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from hoopstack.functions import hex_surrogate_key, lenient_short, rounded_ratio
from hoopstack.functions.casts import na_to_null
from hoopstack.functions.math import sum_of_counts
from hoopstack.operators.cleaning import LEAGUE_AVERAGE, MULTI_TEAM, exclude_summary_rows
from hoopstack.operators.joins import bounded_broadcast

# Stored table names, in build order.
TEAMS = "teams"
TEAM_SEASON_STATS = "teamseasonstats"
PLAYERS = "players"
AWARD_SHARE = "playerseasonawardshare"
ADVANCED_STATS = "playerseasonadvancedstats"
PLAYER_SEASON_STATS = "playerseasonstats"
PLAY_BY_PLAY_STATS = "playerseasonplaybyplaystats"
WAREHOUSE_TABLES = (TEAMS, TEAM_SEASON_STATS, PLAYERS, AWARD_SHARE, ADVANCED_STATS,
                    PLAYER_SEASON_STATS, PLAY_BY_PLAY_STATS)

STINT_KEY = ("PlayerId", "Season", "TeamId")

# Kinds of output column.
KEEP = "keep"        # copied with its raw type
SHORT = "short"      # 16-bit integer, NULL when not a number in range
FLOAT = "float"      # 32-bit float, NULL for bad text
MEASURE = "measure"  # string measure: 'NA' to NULL, then float; typed measure kept
RATE = "rate"        # count per game, double rounded to 2 places

# Team season measures: raw column and output name, after the counts.
TEAM_SEASON_MEASURES = (
    ("age", "AverageAge"),
    ("mov", "AverageMarginOfVictory"),
    ("sos", "StrengthOfSchedule"),
    ("srs", "SimpleRating"),
    ("o_rtg", "OffensiveRating"),
    ("d_rtg", "DefensiveRating"),
    ("n_rtg", "NetRating"),
    ("pace", "Pace"),
    ("f_tr", "FreeThrowRate"),
    ("x3p_ar", "ThreePointAttemptRate"),
    ("ts_percent", "TrueShootingPercentage"),
    ("e_fg_percent", "EffectiveFieldGoalPercentage"),
    ("tov_percent", "TurnoverPercentage"),
    ("orb_percent", "OffensiveReboundPercentage"),
    ("ft_fga", "FreeThrowFactor"),
    ("opp_e_fg_percent", "OpponentEFGPercentage"),
    ("opp_tov_percent", "OpponentTOVPercentage"),
    ("opp_ft_fga", "OpponentFreeThrowFactor"),
)


@dataclass(frozen=True)
class FactSpec:
    """How one player fact table is built from its raw table."""

    name: str
    columns: tuple[tuple[str, str, str], ...]
    drop_multi_team: bool = True
    sentinel_pass: bool = True


_KEYS = (("player_id", "PlayerId", KEEP), ("season", "Season", KEEP))

ADVANCED_SPEC = FactSpec(ADVANCED_STATS, _KEYS + (
    ("per", "PlayerEfficiencyRating", MEASURE),
    ("ts_percent", "TrueShootingPercentage", MEASURE),
    ("x3p_ar", "ThreePointAttemptRate", MEASURE),
    ("f_tr", "FreeThrowRate", MEASURE),
    ("orb_percent", "OffensiveReboundPercentage", MEASURE),
    ("drb_percent", "DefensiveReboundPercentage", MEASURE),
    ("trb_percent", "TotalReboundPercentage", MEASURE),
    ("ast_percent", "AssistPercentage", MEASURE),
    ("stl_percent", "StealPercentage", MEASURE),
    ("blk_percent", "BlockPercentage", MEASURE),
    ("tov_percent", "TurnoverPercentage", MEASURE),
    ("usg_percent", "UsagePercentage", MEASURE),
    ("ows", "OffensiveWinShares", MEASURE),
    ("dws", "DefensiveWinShares", MEASURE),
    ("ws", "WinShares", MEASURE),
    ("ws_48", "WinSharesPer48", MEASURE),
    ("obpm", "OffensiveBoxPlusMinus", MEASURE),
    ("dbpm", "DefensiveBoxPlusMinus", MEASURE),
    ("bpm", "BoxPlusMinus", MEASURE),
    ("vorp", "ValueOverReplacementPlayer", MEASURE),
))

# Two output names are misspelt on purpose: later queries read them by name.
PLAY_BY_PLAY_SPEC = FactSpec(PLAY_BY_PLAY_STATS, _KEYS + (
    ("pg_percent", "PointGuardPercent", MEASURE),
    ("sg_percent", "ShootingGuardPercent", MEASURE),
    ("sf_percent", "SmallForwardPercent", MEASURE),
    ("pf_percent", "PowerForwardPercent", MEASURE),
    ("c_percent", "CenterPercent", MEASURE),
    ("on_court_plus_minus_per_100_poss", "OnCourtPlusMinusPer100Poss", MEASURE),
    ("net_plus_minus_per_100_poss", "NetPlusMinutPer100Poss", MEASURE),
    ("shooting_foul_drawn", "ShootingFoulDrawnPerGame", RATE),
    ("offensive_foul_drawn", "OffensiveFoulDrawnPerGame", RATE),
    ("points_generated_by_assists", "PointsGeneratedByAssitsPerGame", RATE),
    ("and1", "And1PerGame", RATE),
))

PER_GAME_SPEC = FactSpec(PLAYER_SEASON_STATS, _KEYS + (
    ("g", "GamesPlayed", SHORT),
    ("gs", "GamesStarted", SHORT),
    ("mp_per_game", "MinutesPerGame", MEASURE),
    ("pts_per_game", "PointsPerGame", MEASURE),
    ("fg_per_game", "FieldGoalsPerGame", MEASURE),
    ("fga_per_game", "FieldGoalsAttemptedPerGame", MEASURE),
    ("fg_percent", "FieldGoalPercentage", MEASURE),
    ("x3p_per_game", "ThreePointersPerGame", MEASURE),
    ("x3pa_per_game", "ThreePointersAttemptedPerGame", MEASURE),
    ("x3p_percent", "ThreePointerPercentage", MEASURE),
    ("x2p_per_game", "TwoPointersPerGame", MEASURE),
    ("x2pa_per_game", "TwoPointersAttemptedPerGame", MEASURE),
    ("x2p_percent", "TwoPointerPercentage", MEASURE),
    ("e_fg_percent", "EffectiveFieldGoalPercentage", MEASURE),
    ("ft_per_game", "FreeThrowsPerGame", MEASURE),
    ("fta_per_game", "FreeThrowsAttemptedPerGame", MEASURE),
    ("ft_percent", "FreeThrowPercentage", MEASURE),
    ("orb_per_game", "OffensiveReboundsPerGame", MEASURE),
    ("drb_per_game", "DefensiveReboundsPerGame", MEASURE),
    ("trb_per_game", "TotalReboundsPerGame", MEASURE),
    ("ast_per_game", "AssistsPerGame", MEASURE),
    ("stl_per_game", "StealsPerGame", MEASURE),
    ("blk_per_game", "BlocksPerGame", MEASURE),
    ("tov_per_game", "TurnoversPerGame", MEASURE),
    ("pf_per_game", "PersonalFoulsPerGame", MEASURE),
))

# Award votes: no multi-team filter and no 'NA' pass, only explicit casts.
AWARD_SPEC = FactSpec(AWARD_SHARE, (
    ("award", "Award", KEEP),
    ("player_id", "PlayerId", KEEP),
    ("season", "Season", KEEP),
    ("pts_won", "PointsWon", SHORT),
    ("pts_max", "MaxPointsPossible", SHORT),
    ("share", "Share", FLOAT),
    ("winner", "WonAward", KEEP),
), drop_multi_team=False, sentinel_pass=False)


def _output_column(df: DataFrame, raw: str, kind: str, sentinel_pass: bool) -> Column:
    dtype = df.schema[raw].dataType
    c = F.col(raw)
    if kind == KEEP:
        return c
    if kind == SHORT:
        if sentinel_pass and isinstance(dtype, StringType):
            c = na_to_null(c)
        return lenient_short(c)
    if kind == FLOAT:
        return c.try_cast("float")
    if kind == MEASURE:
        if isinstance(dtype, NumericType):
            return c
        return (na_to_null(c) if sentinel_pass else c).try_cast("float")
    if kind == RATE:
        return rounded_ratio(c, "g")
    raise ValueError(f"unknown column kind {kind}")


# --------------------------------------------------------------------------
# Teams


def matched_team_summaries(team_summaries: DataFrame, team_abbrevs: DataFrame) -> DataFrame:
    """Team seasons with their canonical code.

    ``League Average`` rows go. The rest join ``team_abbrevs`` on team, season
    and league; the abbreviation there replaces the summary's own. A repeated
    abbreviation line repeats the match.
    """
    summaries = exclude_summary_rows(team_summaries, "team", LEAGUE_AVERAGE).drop("abbreviation")
    codes = team_abbrevs.select("team", "season", "lg", "abbreviation")
    return summaries.join(codes, ["team", "season", "lg"], "inner")


def build_teams(matched: DataFrame) -> DataFrame:
    """Distinct (team name, canonical code, league) with a hex surrogate key.

    The key covers league and code but not the name, so one code with two
    names in one league gives two rows with one ``TeamId``.
    """
    return (
        matched.select(
            F.col("team").alias("TeamName"),
            F.col("abbreviation").alias("TeamNameShort"),
            F.col("lg").alias("League"),
        )
        .distinct()
        .withColumn("TeamId", hex_surrogate_key("League", "TeamNameShort"))
    )


def unique_teams(matched: DataFrame) -> DataFrame:
    """One row per (code, league), named by its latest season.

    Of two names in that season the greater in binary order wins, so
    ``TeamId`` is unique.
    """
    latest = F.max_by(F.col("team"), F.struct(F.col("season"), F.col("team")))
    return (
        matched.groupBy(F.col("abbreviation").alias("TeamNameShort"), F.col("lg").alias("League"))
        .agg(latest.alias("TeamName"))
        .select(hex_surrogate_key("League", "TeamNameShort").alias("TeamId"),
                "TeamName", "TeamNameShort", "League")
    )


def team_seasons_with_code(matched: DataFrame, teams: DataFrame) -> DataFrame:
    """Typed team seasons with ``TeamId`` and the canonical code.

    Matched summaries join ``teams`` on code and league, one row per
    matching pair.
    """
    dim = bounded_broadcast(teams.select("TeamId", "TeamNameShort", "League"))
    joined = matched.join(
        dim,
        (matched["abbreviation"] == dim["TeamNameShort"]) & (matched["lg"] == dim["League"]),
        "inner",
    )
    wins = lenient_short("w")
    losses = lenient_short("l")
    return joined.select(
        "TeamId",
        "TeamNameShort",
        F.col("season").alias("Season"),
        F.col("playoffs").cast("boolean").alias("MadePlayoffs"),
        F.col("age").try_cast("float").alias("AverageAge"),
        wins.alias("Wins"),
        losses.alias("Losses"),
        sum_of_counts(wins, losses).alias("GamesPlayed"),
        lenient_short("pw").alias("PredictedWins"),
        lenient_short("pl").alias("PredictedLosses"),
        *[F.col(raw).try_cast("float").alias(out) for raw, out in TEAM_SEASON_MEASURES[1:]],
    )


def team_season_lookup(team_seasons: DataFrame) -> DataFrame:
    """``TeamId``, code and season for each team-season row, not de-duplicated.

    It has no league: a code used by two leagues in one season, a code with
    two names or a repeated abbreviation line gives several rows for one
    (code, season), and every player fact joined to it is multiplied.
    """
    return team_seasons.select("TeamId", "TeamNameShort", "Season")


def build_team_season_stats(team_seasons: DataFrame) -> DataFrame:
    """Team record and ratings per team season (the lookup's code dropped)."""
    return team_seasons.drop("TeamNameShort")


# --------------------------------------------------------------------------
# Players and player facts


def build_players(player_careers: DataFrame) -> DataFrame:
    """One row per raw career line: id, name as stored, Hall of Fame flag."""
    return player_careers.select(
        F.col("player_id").alias("PlayerId"),
        F.col("player").alias("PlayerName"),
        F.col("hof").cast("boolean").alias("MadeHallOfFame"),
    )


def attach_team_key(fact: DataFrame, lookup: DataFrame) -> DataFrame:
    """Inner join of raw player rows to the lookup on code and season.

    Unmatched rows vanish; duplicate lookup rows multiply. The lookup is
    broadcast after a size check.
    """
    side = bounded_broadcast(lookup.select(
        F.col("TeamId"), F.col("TeamNameShort").alias("_code"), F.col("Season").alias("_season")))
    return fact.join(side, (fact["tm"] == side["_code"]) & (fact["season"] == side["_season"]), "inner")


def build_fact(raw: DataFrame, lookup: DataFrame, spec: FactSpec) -> DataFrame:
    """Build one player fact table from its raw table and the lookup."""
    rows = exclude_summary_rows(raw, "tm", MULTI_TEAM) if spec.drop_multi_team else raw
    needed = {"tm", "season", "g"} & set(raw.columns)
    rows = rows.select(*sorted(needed | {r for r, _, _ in spec.columns}))
    joined = attach_team_key(rows, lookup)
    outputs = []
    for raw_name, out_name, kind in spec.columns:
        outputs.append(_output_column(joined, raw_name, kind, spec.sentinel_pass).alias(out_name))
        if out_name == "Season":
            outputs.append(F.col("TeamId"))
    return joined.select(*outputs)


def build_award_shares(award_shares: DataFrame, lookup: DataFrame) -> DataFrame:
    """Award votes per stint and award, with ``TeamId``; ``TOT`` rows find no team."""
    return build_fact(award_shares, lookup, AWARD_SPEC).select(
        "Award", "PlayerId", "Season", "TeamId", "PointsWon", "MaxPointsPossible", "Share", "WonAward")


def build_advanced_stats(player_advanced: DataFrame, lookup: DataFrame) -> DataFrame:
    """Twenty advanced measures per stint, multi-team summary rows excluded."""
    return build_fact(player_advanced, lookup, ADVANCED_SPEC)


def build_play_by_play_stats(player_play_by_play: DataFrame, lookup: DataFrame) -> DataFrame:
    """Position shares, plus-minus and four per-game rates per stint."""
    return build_fact(player_play_by_play, lookup, PLAY_BY_PLAY_SPEC)


def build_player_season_stats(player_per_game: DataFrame, lookup: DataFrame) -> DataFrame:
    """Games, starts and 23 per-game measures per stint."""
    return build_fact(player_per_game, lookup, PER_GAME_SPEC)


# --------------------------------------------------------------------------
# Whole team side from the raw tables


@dataclass
class TeamTables:
    """The team side of the warehouse, built once and shared."""

    matched: DataFrame
    teams: DataFrame
    team_seasons: DataFrame
    lookup: DataFrame
    team_season_stats: DataFrame


def build_team_tables(team_summaries: DataFrame, team_abbrevs: DataFrame) -> TeamTables:
    # The team files have a fixed size at every scale, so reading them again is
    # cheap, and a later build in the same session sees replaced files.
    matched = matched_team_summaries(team_summaries, team_abbrevs)
    teams = build_teams(matched)
    team_seasons = team_seasons_with_code(matched, teams)
    return TeamTables(
        matched=matched,
        teams=teams,
        team_seasons=team_seasons,
        lookup=team_season_lookup(team_seasons),
        team_season_stats=build_team_season_stats(team_seasons),
    )


# --------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect, raw tables as views under their own names),
# used by the tests as an independent statement of each table.

MATCHED_TEAMS_SQL = """
matched AS (
    SELECT s.*, a.abbreviation AS code
    FROM team_summaries s
    JOIN team_abbrevs a ON s.team = a.team AND s.season = a.season AND s.lg = a.lg
    WHERE s.team <> 'League Average'
),
teams AS (
    SELECT DISTINCT team AS TeamName, code AS TeamNameShort, lg AS League,
           upper(hex(lg)) || upper(hex(code)) AS TeamId
    FROM matched
),
team_seasons AS (
    SELECT t.TeamId, m.code AS TeamNameShort, m.season AS Season,
           m.playoffs AS MadePlayoffs, TRY_CAST(m.age AS FLOAT) AS AverageAge,
           TRY_CAST(m.w AS SMALLINT) AS Wins, TRY_CAST(m.l AS SMALLINT) AS Losses,
           TRY_CAST(TRY_CAST(m.w AS SMALLINT) + TRY_CAST(m.l AS SMALLINT) AS SMALLINT) AS GamesPlayed,
           TRY_CAST(m.pw AS SMALLINT) AS PredictedWins, TRY_CAST(m.pl AS SMALLINT) AS PredictedLosses,
           TRY_CAST(m.mov AS FLOAT) AS AverageMarginOfVictory, TRY_CAST(m.sos AS FLOAT) AS StrengthOfSchedule,
           TRY_CAST(m.srs AS FLOAT) AS SimpleRating, TRY_CAST(m.o_rtg AS FLOAT) AS OffensiveRating,
           TRY_CAST(m.d_rtg AS FLOAT) AS DefensiveRating, TRY_CAST(m.n_rtg AS FLOAT) AS NetRating,
           TRY_CAST(m.pace AS FLOAT) AS Pace, TRY_CAST(m.f_tr AS FLOAT) AS FreeThrowRate,
           TRY_CAST(m.x3p_ar AS FLOAT) AS ThreePointAttemptRate,
           TRY_CAST(m.ts_percent AS FLOAT) AS TrueShootingPercentage,
           TRY_CAST(m.e_fg_percent AS FLOAT) AS EffectiveFieldGoalPercentage,
           TRY_CAST(m.tov_percent AS FLOAT) AS TurnoverPercentage,
           TRY_CAST(m.orb_percent AS FLOAT) AS OffensiveReboundPercentage,
           TRY_CAST(m.ft_fga AS FLOAT) AS FreeThrowFactor,
           TRY_CAST(m.opp_e_fg_percent AS FLOAT) AS OpponentEFGPercentage,
           TRY_CAST(m.opp_tov_percent AS FLOAT) AS OpponentTOVPercentage,
           TRY_CAST(m.opp_ft_fga AS FLOAT) AS OpponentFreeThrowFactor
    FROM matched m JOIN teams t ON m.code = t.TeamNameShort AND m.lg = t.League
),
lookup AS (SELECT TeamId, TeamNameShort, Season FROM team_seasons)
"""

BUILD_TEAMS_SQL = "WITH " + MATCHED_TEAMS_SQL + "SELECT TeamName, TeamNameShort, League, TeamId FROM teams"

TEAM_SEASON_STATS_SQL = "WITH " + MATCHED_TEAMS_SQL + "SELECT * EXCLUDE (TeamNameShort) FROM team_seasons"

TEAM_SEASON_LOOKUP_SQL = "WITH " + MATCHED_TEAMS_SQL + "SELECT * FROM lookup"

UNIQUE_TEAMS_SQL = "WITH " + MATCHED_TEAMS_SQL + """
SELECT upper(hex(lg)) || upper(hex(code)) AS TeamId,
       arg_max(team, (season, team)) AS TeamName, code AS TeamNameShort, lg AS League
FROM matched GROUP BY code, lg
"""

PLAYERS_SQL = "SELECT player_id AS PlayerId, player AS PlayerName, hof AS MadeHallOfFame FROM player_careers"

AWARD_SHARES_BODY = """
SELECT a.award AS Award, a.player_id AS PlayerId, a.season AS Season, l.TeamId,
       TRY_CAST(trunc(a.pts_won) AS SMALLINT) AS PointsWon,
       TRY_CAST(trunc(a.pts_max) AS SMALLINT) AS MaxPointsPossible,
       CAST(a.share AS FLOAT) AS Share, a.winner AS WonAward
FROM award_shares a JOIN lookup l ON a.tm = l.TeamNameShort AND a.season = l.Season
"""


def _float(col: str) -> str:
    return f"TRY_CAST(NULLIF(r.{col}, 'NA') AS FLOAT)"


ADVANCED_STATS_BODY = """
SELECT r.player_id AS PlayerId, r.season AS Season, l.TeamId,
""" + ",\n".join(
    f"       {_float(raw)} AS {out}" if raw not in ("ows", "dws", "ws") else f"       r.{raw} AS {out}"
    for raw, out, _ in ADVANCED_SPEC.columns[2:]
) + """
FROM player_advanced r JOIN lookup l ON r.tm = l.TeamNameShort AND r.season = l.Season
WHERE r.tm <> 'TOT'
"""


def _rate(col: str) -> str:
    # Half away from zero on the exact quotient of two integers.
    return (f"CASE WHEN r.g IS NULL OR r.g = 0 OR r.{col} IS NULL THEN NULL ELSE "
            f"sign(r.{col}) * ((200 * abs(r.{col}) + r.g) // (2 * r.g)) / 100.0 END")


PLAY_BY_PLAY_STATS_BODY = """
SELECT r.player_id AS PlayerId, r.season AS Season, l.TeamId,
""" + ",\n".join(
    f"       {_float(raw)} AS {out}" if kind == MEASURE else f"       {_rate(raw)} AS {out}"
    for raw, out, kind in PLAY_BY_PLAY_SPEC.columns[2:]
) + """
FROM player_play_by_play r JOIN lookup l ON r.tm = l.TeamNameShort AND r.season = l.Season
WHERE r.tm <> 'TOT'
"""

_DOUBLE_PER_GAME = {"pts_per_game", "fg_per_game", "fga_per_game", "x2p_per_game", "x2pa_per_game",
                    "ft_per_game", "fta_per_game", "trb_per_game", "ast_per_game", "pf_per_game"}

PLAYER_SEASON_STATS_BODY = """
SELECT r.player_id AS PlayerId, r.season AS Season, l.TeamId,
       TRY_CAST(r.g AS SMALLINT) AS GamesPlayed,
       CASE WHEN regexp_full_match(trim(r.gs), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.gs) AS SMALLINT) END AS GamesStarted,
""" + ",\n".join(
    f"       r.{raw} AS {out}" if raw in _DOUBLE_PER_GAME else f"       {_float(raw)} AS {out}"
    for raw, out, _ in PER_GAME_SPEC.columns[4:]
) + """
FROM player_per_game r JOIN lookup l ON r.tm = l.TeamNameShort AND r.season = l.Season
WHERE r.tm <> 'TOT'
"""

AWARD_SHARES_SQL = "WITH " + MATCHED_TEAMS_SQL + AWARD_SHARES_BODY

ADVANCED_STATS_SQL = "WITH " + MATCHED_TEAMS_SQL + ADVANCED_STATS_BODY

PLAY_BY_PLAY_STATS_SQL = "WITH " + MATCHED_TEAMS_SQL + PLAY_BY_PLAY_STATS_BODY

PLAYER_SEASON_STATS_SQL = "WITH " + MATCHED_TEAMS_SQL + PLAYER_SEASON_STATS_BODY
