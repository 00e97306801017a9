"""Season reports over the raw tables and the warehouse.

All of them are grouped aggregates or windows over small per-key groups,
written with built-in functions. Aggregates combine partial results on the
map side, so a hot season, league or player does not pile its raw rows into
one task; windows only run after rows are reduced to one per player and
season, and top-k windows get Spark's per-partition group limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopstack.functions import normalize_award, parse_decimal
from hoopstack.operators.cleaning import MULTI_TEAM
from hoopstack.operators.joins import bounded_broadcast
from hoopstack.operators.ranking import descending_ranks
from hoopstack.operators.stints import collapse_copies, whole_season_rows
from hoopstack.plans.model import HOLDOUT_SEASON, materialize


def team_rows(df: DataFrame) -> DataFrame:
    """Rows of one team: neither the multi-team summary nor a missing code."""
    return df.filter(F.col("tm") != F.lit(MULTI_TEAM))


# --------------------------------------------------------------------------
# Awards


def award_votes(award_shares: DataFrame) -> DataFrame:
    """One row per (season, normalized award, player) with the largest share
    and whether any of its rows is a winner."""
    return award_shares.groupBy(
        "season", normalize_award("award").alias("award"), "player_id"
    ).agg(
        F.max("share").alias("share"),
        F.max(F.coalesce(F.col("winner"), F.lit(False))).alias("won"),
    )


def award_winners_by_season(award_shares: DataFrame) -> DataFrame:
    """Each season's winners of each award; several per award are kept."""
    return (award_votes(award_shares).filter("won")
            .select("season", "award", "player_id", F.col("share").cast("double")))


def top_vote_getters(award_shares: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` largest shares per season and award, ties by player id."""
    votes = award_votes(award_shares).filter(F.col("share").isNotNull())
    order = Window.partitionBy("season", "award").orderBy(F.col("share").desc(), "player_id")
    return (votes.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= top)
            .select("season", "award", "rank", "player_id", F.col("share").cast("double")))


def award_share_history(award_shares: DataFrame) -> DataFrame:
    """Each player's voting record across seasons and awards."""
    votes = award_votes(award_shares)
    return votes.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("vote_rows"),
        F.count_if("won").alias("awards_won"),
        F.max("share").cast("double").alias("max_share"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.array_sort(F.collect_set("award")).alias("awards"),
    )


# --------------------------------------------------------------------------
# Players


def player_career_totals(player_per_game: DataFrame) -> DataFrame:
    """Career span, distinct seasons, stints, teams and games per player."""
    stints = team_rows(player_per_game).groupBy("player_id", "seas_id").agg(
        F.max("g").alias("g"),
        F.min("season").alias("first"),
        F.max("season").alias("last"),
        F.collect_set("season").alias("seasons"),
        F.collect_set("tm").alias("teams"),
    )
    return stints.groupBy("player_id").agg(
        F.min("first").alias("first_season"),
        F.max("last").alias("last_season"),
        F.size(F.array_distinct(F.flatten(F.collect_list("seasons")))).cast("bigint").alias("seasons"),
        F.count(F.lit(1)).alias("stints"),
        F.size(F.array_distinct(F.flatten(F.collect_list("teams")))).cast("bigint").alias("teams"),
        F.sum(F.coalesce(F.col("g"), F.lit(0))).cast("bigint").alias("games"),
    )


def season_over_season_change(player_advanced: DataFrame) -> DataFrame:
    """Change in efficiency rating from each player's previous season played."""
    stints = collapse_copies(player_advanced, {"per": F.max(parse_decimal("per"))})
    whole = whole_season_rows(stints, ["per"])
    prev = Window.partitionBy("player_id").orderBy("season")
    return whole.select(
        "player_id", "season", "per",
        F.lag("season").over(prev).alias("prev_season"),
        F.lag("per").over(prev).alias("prev_per"),
    ).withColumn("per_change", F.col("per") - F.col("prev_per"))


def rookie_class_summary(player_per_game: DataFrame) -> DataFrame:
    """Rookies per season, their games and average games."""
    stints = collapse_copies(player_per_game, {
        "g": F.max("g"), "experience": F.max("experience")})
    whole = whole_season_rows(stints, ["g", "experience"]).filter(F.col("experience") == 1)
    return whole.groupBy("season").agg(
        F.count(F.lit(1)).alias("rookies"),
        F.sum(F.coalesce(F.col("g"), F.lit(0))).cast("bigint").alias("rookie_games"),
    ).withColumn("avg_games", F.col("rookie_games") / F.col("rookies"))


def players_with_known_hof(player_careers: DataFrame) -> DataFrame:
    """Each player's Hall of Fame flag; players whose rows disagree on it or lack it are left out."""
    return player_careers.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("hof").alias("_known"),
        F.countDistinct("hof").alias("_values"),
        F.max("hof").alias("hof"),
    ).filter((F.col("_rows") == F.col("_known")) & (F.col("_values") == 1)).select("player_id", "hof")


def hall_of_fame_comparison(player_careers: DataFrame, player_advanced: DataFrame) -> DataFrame:
    """Average career win shares and seasons, Hall of Fame players against the rest."""
    players = players_with_known_hof(player_careers)
    stints = collapse_copies(player_advanced, {"ws": F.max("ws")})
    careers = whole_season_rows(stints, ["ws"]).groupBy("player_id").agg(
        F.sum(F.coalesce(F.col("ws"), F.lit(0.0))).alias("career_ws"),
        F.count(F.lit(1)).alias("career_seasons"),
    )
    joined = players.join(careers, "player_id", "left")
    return joined.groupBy("hof").agg(
        F.count(F.lit(1)).alias("players"),
        F.avg(F.coalesce(F.col("career_ws"), F.lit(0.0))).alias("avg_career_ws"),
        F.avg(F.coalesce(F.col("career_seasons"), F.lit(0)).cast("double")).alias("avg_career_seasons"),
    )


def player_rank_in_season(player_advanced: DataFrame) -> DataFrame:
    """Players ranked within each season by the win shares of their whole-season row.

    Ranks are computed over value ranges of each season (see
    :mod:`hoopstack.operators.ranking`), so one large season is spread over
    many tasks.
    """
    stints = collapse_copies(player_advanced, {"ws": F.max("ws")})
    # Written once: the cut points, range sizes and ranks all read these rows.
    whole = materialize(whole_season_rows(stints, ["ws"]).filter(F.col("ws").isNotNull()).select(
        "player_id", "season", "ws"))
    positive = whole.groupBy("season").agg(
        F.sum(F.when(F.col("ws") > 0, F.col("ws"))).alias("_positive"))
    ranked = descending_ranks(whole, "season", "ws")
    return (
        ranked.join(bounded_broadcast(positive), "season", "left")
        .select(
            "player_id", "season", "ws", "rank", "dense_rank",
            F.try_divide(F.col("ws"), F.when(F.col("_positive") != 0, F.col("_positive")))
            .alias("share_of_season"),
        )
    )


def player_team_history(player_per_game: DataFrame) -> DataFrame:
    """The ordered list of teams per player, with team count and traded seasons."""
    stints = collapse_copies(team_rows(player_per_game), {"_n": F.count(F.lit(1))})
    seasons = stints.groupBy("player_id", "season").agg(
        F.count(F.lit(1)).alias("_stints"),
        F.collect_list(F.struct("season", "seas_id", "tm")).alias("_entries"),
    )
    return seasons.groupBy("player_id").agg(
        F.transform(F.array_sort(F.flatten(F.collect_list("_entries"))), lambda e: e["tm"]).alias("teams"),
        F.size(F.array_distinct(F.flatten(F.collect_list(
            F.transform("_entries", lambda e: e["tm"]))))).cast("bigint").alias("n_teams"),
        F.count_if(F.col("_stints") >= 2).alias("traded_seasons"),
    )


# --------------------------------------------------------------------------
# Seasons and leagues


def season_league_averages(player_per_game: DataFrame) -> DataFrame:
    """Games-weighted points and minutes per game, per season and league."""
    rows = team_rows(player_per_game).distinct()
    pts = F.col("pts_per_game")
    mp = parse_decimal("mp_per_game")
    g = F.col("g").cast("double")
    return rows.groupBy("season", "lg").agg(
        F.countDistinct("player_id").alias("players"),
        F.count(F.lit(1)).alias("stints"),
        F.sum("g").cast("bigint").alias("games"),
        F.try_divide(F.sum(g * pts), F.sum(F.when(pts.isNotNull(), g))).alias("points_per_game"),
        F.try_divide(F.sum(g * mp), F.sum(F.when(mp.isNotNull(), g))).alias("minutes_per_game"),
    )


def three_point_trend(player_per_game: DataFrame) -> DataFrame:
    """Share of field-goal attempts from three-point range, per season and league."""
    rows = team_rows(player_per_game).distinct().select(
        "season", "lg", F.col("g").cast("double").alias("g"),
        parse_decimal("x3pa_per_game").alias("x3pa"),
        F.col("fga_per_game").cast("double").alias("fga"),
    ).filter(F.col("x3pa").isNotNull() & F.col("fga").isNotNull())
    return rows.groupBy("season", "lg").agg(
        F.sum(F.col("g") * F.col("fga")).alias("attempts"),
        F.sum(F.col("g") * F.col("x3pa")).alias("three_attempts"),
    ).withColumn("three_rate", F.try_divide(
        F.col("three_attempts"), F.when(F.col("attempts") != 0, F.col("attempts"))))


POSITION_SHARES = (("pg", "pg_percent"), ("sg", "sg_percent"), ("sf", "sf_percent"),
                   ("pf", "pf_percent"), ("c", "c_percent"))


def position_mix_by_season(player_play_by_play: DataFrame) -> DataFrame:
    """Minutes-weighted share of play at each position per season, in percent."""
    rows = team_rows(player_play_by_play).distinct().select(
        "season", F.col("mp").cast("double").alias("mp"),
        *[parse_decimal(raw).alias(out) for out, raw in POSITION_SHARES])
    usable = rows.filter((F.col("mp") > 0) & F.expr(
        " AND ".join(f"{out} IS NOT NULL" for out, _ in POSITION_SHARES)))
    return usable.groupBy("season").agg(
        F.sum("mp").alias("minutes"),
        *[(F.sum(F.col("mp") * F.col(out)) / F.sum("mp")).alias(out) for out, _ in POSITION_SHARES],
    )


def games_rollup_by_league_season(player_per_game: DataFrame) -> DataFrame:
    """Stints and games per league and season, league subtotals and a grand total."""
    # Rows of a stint come together once; every later step works on one stint or on totals.
    entry = F.struct("lg", "season", "g")
    stints = (team_rows(player_per_game).select("seas_id", "lg", "season", "g").repartition("seas_id")
              .groupBy("seas_id", "lg", "season").agg(F.max("g").alias("g"))
              .groupBy("seas_id").agg(F.collect_list(entry).alias("entries")))
    no_league, no_season = F.lit(None).cast("string"), F.lit(None).cast("int")

    def part(level: int, lg: Column, season: Column, entries: Column) -> Column:
        games = F.array_max(F.transform(entries, lambda e: e["g"]))
        return F.struct(F.lit(level).alias("level"), lg.alias("lg"), season.alias("season"), games.alias("g"))

    # A stint found in two leagues or seasons still counts once in what covers both.
    entries = F.col("entries")
    leagues = F.array_distinct(F.transform(entries, lambda e: e["lg"]))
    parts = F.concat(
        F.transform(entries, lambda e: part(2, e["lg"], e["season"], F.array(e))),
        F.transform(leagues, lambda lg: part(1, lg, no_season, F.filter(entries, lambda e: e["lg"].eqNullSafe(lg)))),
        F.array(part(0, no_league, no_season, entries)))
    return stints.select("seas_id", F.inline(parts)).groupBy("level", "lg", "season").agg(
        F.count("seas_id").alias("stints"),
        F.sum(F.coalesce(F.col("g"), F.lit(0))).cast("bigint").alias("games"))


def approx_distinct_players(player_per_game: DataFrame, rsd: float = 0.01,
                            exact_below: int = 200) -> DataFrame:
    """Estimated distinct players per season and league, with exact row counts.

    A HyperLogLog++ sketch estimates every group. Groups whose estimate is
    at most ``exact_below`` are recounted exactly, so small groups are never
    off; their rows are deduplicated on the map side before the shuffle.
    """
    estimates = player_per_game.groupBy("season", "lg").agg(
        F.approx_count_distinct("player_id", rsd).alias("_estimate"),
        F.count(F.lit(1)).alias("exact_rows"),
    )
    small = estimates.filter(F.col("_estimate") <= exact_below).select("season", "lg")
    exact = (
        player_per_game.join(bounded_broadcast(small), ["season", "lg"], "left_semi")
        .groupBy("season", "lg").agg(F.countDistinct("player_id").alias("_exact"))
    )
    joined = estimates.join(exact, ["season", "lg"], "left")
    return joined.select(
        "season", "lg",
        F.coalesce(F.col("_exact"), F.col("_estimate")).cast("bigint").alias("players_estimate"),
        "exact_rows",
    )


def approx_stat_quantiles(player_advanced: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of efficiency and win shares per season."""
    rows = team_rows(player_advanced).distinct().select(
        "season", parse_decimal("per").alias("per"), F.col("ws").cast("double").alias("ws"))
    return rows.groupBy("season").agg(
        F.count("per").alias("n"),
        F.percentile_approx("per", [0.5, 0.9], accuracy).alias("_per"),
        F.percentile_approx("ws", [0.5, 0.9], accuracy).alias("_ws"),
    ).select(
        "season", "n",
        F.col("_per")[0].alias("per_p50"), F.col("_per")[1].alias("per_p90"),
        F.col("_ws")[0].alias("ws_p50"), F.col("_ws")[1].alias("ws_p90"),
    )


def stratified_sample_by_season(player_per_game: DataFrame, fraction: float = 0.1,
                                seed: int = 42, min_rows: int = 50) -> DataFrame:
    """Keep each row with probability ``fraction``, reproducibly.

    A row's draw is a hash of the seed and the row's place in its file, so
    repeated rows are drawn independently and the same files give the same
    sample however they are partitioned; ``player_per_game`` must therefore be
    read from Parquet files. A season with at
    least ``min_rows`` rows where no draw falls below ``fraction`` keeps its
    lowest draw, so every such season is represented.
    """
    cols = ["seas_id", "season", "player_id", "tm", "g"]
    draw = (F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
            .bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2 ** 63)))
    drawn = player_per_game.select(*cols, draw.alias("_u"))
    kept = drawn.filter(F.col("_u") < fraction).select(*cols)
    fallback = (
        drawn.groupBy("season").agg(
            F.count(F.lit(1)).alias("_n"),
            F.min("_u").alias("_min"),
            F.min(F.struct("_u", *cols)).alias("_row"),
        )
        .filter((F.col("_n") >= min_rows) & (F.col("_min") >= fraction))
        .select(*[F.col("_row")[c].alias(c) for c in cols])
    )
    return kept.unionByName(fallback)


# --------------------------------------------------------------------------
# Teams


def team_roster_sizes(player_season_stats: DataFrame) -> DataFrame:
    """Distinct players and stint rows per team season."""
    return player_season_stats.groupBy("TeamId", "Season").agg(
        F.countDistinct("PlayerId").alias("players"),
        F.count(F.lit(1)).alias("rows"),
    )


def team_over_under_performance(team_season_stats: DataFrame) -> DataFrame:
    """Team seasons ranked within each season by wins above predicted wins."""
    seasons = team_season_stats.groupBy("TeamId", "Season").agg(
        F.max("Wins").cast("int").alias("wins"),
        F.max("PredictedWins").cast("int").alias("predicted_wins"),
    ).filter(F.col("wins").isNotNull() & F.col("predicted_wins").isNotNull())
    order = Window.partitionBy("Season").orderBy(F.col("surplus").desc())
    return (seasons.withColumn("surplus", F.col("wins") - F.col("predicted_wins"))
            .withColumn("rank", F.rank().over(order)))


def team_win_share_consistency(team_season_stats: DataFrame, advanced_stats: DataFrame) -> DataFrame:
    """Team wins against the sum of the team's players' win shares."""
    wins = team_season_stats.groupBy("TeamId", "Season").agg(
        F.max("Wins").cast("int").alias("wins")).filter(F.col("wins").isNotNull())
    shares = advanced_stats.groupBy("TeamId", "Season").agg(F.sum("WinShares").alias("player_ws"))
    return (wins.join(shares, ["TeamId", "Season"], "left")
            .withColumn("gap", F.col("wins") - F.col("player_ws")))


def franchise_code_history(team_season_stats: DataFrame, teams: DataFrame) -> DataFrame:
    """Seasons and names behind each surrogate team key."""
    seasons = team_season_stats.groupBy("TeamId").agg(
        F.min("Season").alias("first_season"),
        F.max("Season").alias("last_season"),
        F.countDistinct("Season").alias("seasons"),
    )
    names = teams.groupBy("TeamId").agg(F.array_sort(F.collect_set("TeamName")).alias("names"))
    return seasons.join(names, "TeamId", "inner")


# --------------------------------------------------------------------------
# Award dataset


def eligible_stints_by_season(dataset: DataFrame, holdout: int = HOLDOUT_SEASON) -> DataFrame:
    """Rows, stints and labelled rows of the award dataset per season."""
    return dataset.groupBy("Season").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("PlayerId", "TeamId").alias("stints"),
        F.count_if(F.col("Share") > 0).alias("labelled_rows"),
    ).withColumn("split", F.when(F.col("Season") == holdout, "test").otherwise("train"))


# --------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect over the raw tables), used by the tests.


def _dec(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
            f"THEN CAST({col} AS DOUBLE) END")


_VOTES_SQL = """
votes AS (
    SELECT season, lower(trim(award)) AS award, player_id, max(share) AS share,
           bool_or(coalesce(winner, false)) AS won
    FROM award_shares GROUP BY ALL
)"""

AWARD_WINNERS_SQL = "WITH " + _VOTES_SQL + """
SELECT season, award, player_id, CAST(share AS DOUBLE) AS share FROM votes WHERE won
"""

TOP_VOTE_GETTERS_SQL = "WITH " + _VOTES_SQL + """
SELECT season, award, CAST(rank AS INTEGER) AS rank, player_id, CAST(share AS DOUBLE) AS share FROM (
    SELECT *, row_number() OVER (PARTITION BY season, award ORDER BY share DESC, player_id) AS rank
    FROM votes WHERE share IS NOT NULL) WHERE rank <= 5
"""

AWARD_SHARE_HISTORY_SQL = "WITH " + _VOTES_SQL + """
SELECT player_id, count(*) AS vote_rows, count(*) FILTER (WHERE won) AS awards_won,
       CAST(max(share) AS DOUBLE) AS max_share, min(season) AS first_season, max(season) AS last_season,
       list_sort(list(DISTINCT award)) AS awards
FROM votes GROUP BY player_id
"""

PLAYER_CAREER_TOTALS_SQL = """
WITH r AS (SELECT * FROM player_per_game WHERE tm <> 'TOT'),
s AS (SELECT player_id, seas_id, max(g) AS g FROM r GROUP BY ALL)
SELECT player_id, min(season) AS first_season, max(season) AS last_season,
       count(DISTINCT season) AS seasons, count(DISTINCT seas_id) AS stints, count(DISTINCT tm) AS teams,
       (SELECT CAST(sum(coalesce(g, 0)) AS BIGINT) FROM s WHERE s.player_id = r.player_id) AS games
FROM r GROUP BY player_id
"""

SEASON_LEAGUE_AVERAGES_SQL = """
WITH r AS (SELECT DISTINCT * FROM player_per_game WHERE tm <> 'TOT'),
m AS (SELECT *, """ + _dec("mp_per_game") + """ AS mp FROM r)
SELECT season, lg, count(DISTINCT player_id) AS players, count(*) AS stints, CAST(sum(g) AS BIGINT) AS games,
       sum(g * pts_per_game) / NULLIF(sum(g) FILTER (WHERE pts_per_game IS NOT NULL), 0) AS points_per_game,
       sum(g * mp) / NULLIF(sum(g) FILTER (WHERE mp IS NOT NULL), 0) AS minutes_per_game
FROM m GROUP BY season, lg
"""

_WHOLE_SEASON_SQL = """
stints AS (
    SELECT seas_id, player_id, season, tm, {values} FROM {table} GROUP BY seas_id, player_id, season, tm
),
per_player AS (
    SELECT player_id, season,
           count(*) FILTER (WHERE tm = 'TOT') AS tot_rows,
           count(DISTINCT seas_id) FILTER (WHERE tm = 'TOT') AS tot_ids,
           count(DISTINCT seas_id) FILTER (WHERE tm <> 'TOT') AS team_ids
    FROM stints GROUP BY player_id, season
),
whole AS (
    SELECT s.* FROM stints s JOIN per_player p USING (player_id, season)
    WHERE (p.tot_rows > 0 AND p.tot_ids = 1 AND s.tm = 'TOT')
       OR (p.tot_rows = 0 AND p.team_ids = 1 AND s.tm <> 'TOT')
)"""

SEASON_OVER_SEASON_CHANGE_SQL = "WITH " + _WHOLE_SEASON_SQL.format(
    values="max(" + _dec("per") + ") AS per", table="player_advanced") + """
SELECT player_id, season, per, prev_season, prev_per, per - prev_per AS per_change FROM (
    SELECT player_id, season, per,
           lag(season) OVER (PARTITION BY player_id ORDER BY season) AS prev_season,
           lag(per) OVER (PARTITION BY player_id ORDER BY season) AS prev_per
    FROM whole)
"""

ROOKIE_CLASS_SQL = "WITH " + _WHOLE_SEASON_SQL.format(
    values="max(g) AS g, max(experience) AS experience", table="player_per_game") + """
SELECT season, count(*) AS rookies, CAST(sum(coalesce(g, 0)) AS BIGINT) AS rookie_games,
       sum(coalesce(g, 0)) / count(*) AS avg_games
FROM whole WHERE experience = 1 GROUP BY season
"""

HALL_OF_FAME_SQL = "WITH " + _WHOLE_SEASON_SQL.format(values="max(ws) AS ws", table="player_advanced") + """,
players AS (
    SELECT player_id, max(hof::INT)::BOOLEAN AS hof FROM player_careers GROUP BY player_id
    HAVING count(*) = count(hof) AND count(DISTINCT hof) = 1
),
careers AS (SELECT player_id, sum(coalesce(ws, 0)) AS career_ws, count(*) AS career_seasons
            FROM whole GROUP BY player_id)
SELECT hof, count(*) AS players, avg(coalesce(career_ws, 0)) AS avg_career_ws,
       avg(coalesce(career_seasons, 0)) AS avg_career_seasons
FROM players LEFT JOIN careers USING (player_id) GROUP BY hof
"""

PLAYER_RANK_SQL = "WITH " + _WHOLE_SEASON_SQL.format(values="max(ws) AS ws", table="player_advanced") + """,
w AS (SELECT player_id, season, ws FROM whole WHERE ws IS NOT NULL),
pos AS (SELECT season, sum(ws) FILTER (WHERE ws > 0) AS positive FROM w GROUP BY season)
SELECT player_id, season, ws,
       CAST(rank() OVER (PARTITION BY season ORDER BY ws DESC) AS INTEGER) AS rank,
       CAST(dense_rank() OVER (PARTITION BY season ORDER BY ws DESC) AS INTEGER) AS dense_rank,
       ws / NULLIF(positive, 0) AS share_of_season
FROM w JOIN pos USING (season)
"""

PLAYER_TEAM_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT player_id, season, seas_id, tm FROM player_per_game WHERE tm <> 'TOT'),
t AS (SELECT player_id, season, count(*) AS n FROM s GROUP BY ALL)
SELECT player_id, list(tm ORDER BY season, seas_id) AS teams, count(DISTINCT tm) AS n_teams,
       (SELECT count(*) FROM t WHERE t.player_id = s.player_id AND t.n >= 2) AS traded_seasons
FROM s GROUP BY player_id
"""

THREE_POINT_TREND_SQL = """
WITH r AS (SELECT season, lg, g, """ + _dec("x3pa_per_game") + """ AS x3pa, fga_per_game AS fga
           FROM (SELECT DISTINCT * FROM player_per_game WHERE tm <> 'TOT'))
SELECT season, lg, sum(g * fga) AS attempts, sum(g * x3pa) AS three_attempts,
       sum(g * x3pa) / NULLIF(sum(g * fga), 0) AS three_rate
FROM r WHERE x3pa IS NOT NULL AND fga IS NOT NULL GROUP BY season, lg
"""

POSITION_MIX_SQL = """
WITH r AS (SELECT season, mp, """ + ", ".join(
    f"{_dec(raw)} AS {out}" for out, raw in POSITION_SHARES) + """
           FROM (SELECT DISTINCT * FROM player_play_by_play WHERE tm <> 'TOT'))
SELECT season, sum(mp) AS minutes, """ + ", ".join(
    f"sum(mp * {out}) / sum(mp) AS {out}" for out, _ in POSITION_SHARES) + """
FROM r WHERE mp > 0 AND """ + " AND ".join(f"{out} IS NOT NULL" for out, _ in POSITION_SHARES) + """
GROUP BY season
"""

GAMES_ROLLUP_SQL = """
WITH s AS (SELECT lg, season, seas_id, max(g) AS g FROM player_per_game WHERE tm <> 'TOT' GROUP BY ALL)
SELECT 2 AS level, lg, season, count(DISTINCT seas_id) AS stints, CAST(sum(coalesce(g, 0)) AS BIGINT) AS games
FROM s GROUP BY lg, season
UNION ALL
SELECT 1, lg, NULL, count(DISTINCT seas_id), CAST(sum(coalesce(g, 0)) AS BIGINT)
FROM (SELECT lg, seas_id, max(g) AS g FROM s GROUP BY ALL) GROUP BY lg
UNION ALL
SELECT 0, NULL, NULL, count(DISTINCT seas_id), CAST(sum(coalesce(g, 0)) AS BIGINT)
FROM (SELECT seas_id, max(g) AS g FROM s GROUP BY ALL)
"""

# Values per season that the quantiles are drawn from (exact values for the tests).
QUANTILE_INPUT_SQL = """
SELECT season, """ + _dec("per") + """ AS per, ws
FROM (SELECT DISTINCT * FROM player_advanced WHERE tm <> 'TOT')
"""


def _warehouse_sql(select: str) -> str:
    from hoopstack.plans import warehouse as wh

    return ("WITH " + wh.MATCHED_TEAMS_SQL + ", pst AS (" + wh.PLAYER_SEASON_STATS_BODY + ")"
            + ", past AS (" + wh.ADVANCED_STATS_BODY + ")" + select)


TEAM_ROSTER_SIZES_SQL = _warehouse_sql("""
SELECT TeamId, Season, count(DISTINCT PlayerId) AS players, count(*) AS rows FROM pst GROUP BY TeamId, Season
""")

TEAM_OVER_UNDER_SQL = _warehouse_sql("""
, t AS (SELECT TeamId, Season, CAST(max(Wins) AS INTEGER) AS wins, CAST(max(PredictedWins) AS INTEGER) AS pw
        FROM team_seasons GROUP BY TeamId, Season)
SELECT TeamId, Season, wins, pw AS predicted_wins, wins - pw AS surplus,
       CAST(rank() OVER (PARTITION BY Season ORDER BY wins - pw DESC) AS INTEGER) AS rank
FROM t WHERE wins IS NOT NULL AND pw IS NOT NULL
""")

TEAM_WIN_SHARE_SQL = _warehouse_sql("""
, t AS (SELECT TeamId, Season, CAST(max(Wins) AS INTEGER) AS wins FROM team_seasons GROUP BY TeamId, Season),
p AS (SELECT TeamId, Season, sum(WinShares) AS player_ws FROM past GROUP BY TeamId, Season)
SELECT t.TeamId, t.Season, wins, player_ws, wins - player_ws AS gap
FROM t LEFT JOIN p ON t.TeamId = p.TeamId AND t.Season = p.Season WHERE wins IS NOT NULL
""")

FRANCHISE_CODE_HISTORY_SQL = _warehouse_sql("""
SELECT s.TeamId, min(Season) AS first_season, max(Season) AS last_season, count(DISTINCT Season) AS seasons,
       (SELECT list_sort(list(DISTINCT TeamName)) FROM teams t WHERE t.TeamId = s.TeamId) AS names
FROM team_seasons s GROUP BY s.TeamId
""")


def _eligible_sql() -> str:
    from hoopstack.plans.award_dataset import AWARD_DATASET_SQL

    return f"""
SELECT Season, count(*) AS rows, count(DISTINCT (PlayerId, TeamId)) AS stints,
       count(*) FILTER (WHERE Share > 0) AS labelled_rows,
       CASE WHEN Season = {HOLDOUT_SEASON} THEN 'test' ELSE 'train' END AS split
FROM ({AWARD_DATASET_SQL}) GROUP BY Season
"""


ELIGIBLE_STINTS_SQL = _eligible_sql()
