"""Forecasts from earlier seasons: players' ratings, the Hall of Fame and teams' wins.

A forecast never sees what it forecasts: models learn only from seasons before
the target, or from players whose careers were over by then, and choices
between models are made in the order of time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Model, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopstack.functions import parse_decimal
from hoopstack.operators.cleaning import MULTI_TEAM
from hoopstack.operators.joins import bounded_broadcast
from hoopstack.operators.stints import collapse_copies, whole_season_rows
from hoopstack.plans.model import materialize
from hoopstack.plans.reports import players_with_known_hof

TARGET_SEASON = 2022

# Minutes after which a season's rating counts as much as what is known besides.
STEADY_MINUTES = 500.0

RATING_INPUTS = ("per", "steady_per", "before", "two_before", "minutes", "experience", "experience_squared")
WINS_INPUTS = ("known_rate", "rate_before", "roster_value", "is_new")
CAREER_INPUTS = ("log_ws", "career_seasons", "best_ws", "three_best", "ws_per_season")


@dataclass
class Forecast:
    """A fitted model (None if there was nothing to learn from) and its forecasts."""

    model: Model | None
    rows: DataFrame


# --------------------------------------------------------------------------
# Efficiency rating of the coming season


def rating_history(player_advanced: DataFrame) -> DataFrame:
    """What is known of each player after each rated season, and the next season's rating.

    ``next_per`` is NULL if the player has no rating in the season right after.
    """
    stints = collapse_copies(player_advanced, {
        "per": F.max(parse_decimal("per")), "mp": F.max("mp"), "experience": F.max("experience")})
    career = Window.partitionBy("player_id").orderBy("season")

    def at(years: int):
        """The rating ``years`` seasons later (earlier if negative)."""
        near = career.rangeBetween(years, years)
        return F.max("per").over(near)

    minutes = F.coalesce(F.nanvl("mp", F.lit(0.0)), F.lit(0.0))
    rated = whole_season_rows(stints, ["per", "mp", "experience"]).select(
        "player_id", "season", "per", F.col("experience").cast("double").alias("experience"),
        minutes.alias("minutes"), at(-1).alias("before"), at(-2).alias("two_before"), at(1).alias("next_per"),
    ).where(F.col("per").isNotNull())
    before = F.coalesce("before", "per")
    return rated.withColumns({
        "steady_per": F.col("per") * F.col("minutes") / (F.col("minutes") + STEADY_MINUTES),
        "before": before,
        "two_before": F.coalesce("two_before", before),
        "experience_squared": F.col("experience") * F.col("experience"),
    })


def _rating_error(model: Model, rows: DataFrame) -> float:
    error = F.col("predicted_per") - F.col("next_per")
    return model.transform(rows).agg(F.avg(error * error)).first()[0]


def next_season_projection(player_advanced: DataFrame, target: int = TARGET_SEASON,
                           penalties: tuple[float, ...] = (0.01, 0.3, 3.0)) -> Forecast:
    """Projected efficiency rating in season ``target`` of every player rated in the season before.

    A ridge regression learns from all pairs of seasons before the target. The
    penalty is the one that served best for the last of these seasons when
    learned from those before it. ``actual_per`` is only set beside the projection.
    Without earlier seasons to learn from, the last rating is projected.
    """
    history = materialize(rating_history(player_advanced.where(F.col("season") <= target)))
    past = history.where((F.col("season") < target - 1) & F.col("next_per").isNotNull())
    current = history.where(F.col("season") == target - 1)
    rows = current.withColumn("predicted_per", F.col("per"))
    model = None
    last = past.agg(F.max("season")).first()[0]
    if last is not None:
        def fit(rows: DataFrame, penalty: float) -> Model:
            learner = LinearRegression(featuresCol="inputs", labelCol="next_per", predictionCol="predicted_per",
                                       regParam=penalty, solver="normal")
            return Pipeline(stages=[VectorAssembler(inputCols=list(RATING_INPUTS), outputCol="inputs"), learner]).fit(rows)

        earlier, latest = past.where(F.col("season") < last), past.where(F.col("season") == last)
        penalty = penalties[0]
        if not earlier.isEmpty():
            penalty = min(penalties, key=lambda x: _rating_error(fit(earlier, x), latest))
        model = fit(past, penalty)
        rows = model.transform(current)
    return Forecast(model, rows.select(
        "player_id", F.lit(target).cast("int").alias("season"), F.col("per").alias("prev_per"),
        F.col("next_per").alias("actual_per"), "predicted_per"))


# --------------------------------------------------------------------------
# Hall of Fame


def career_measures(player_advanced: DataFrame) -> DataFrame:
    """Length and win shares of every career, over whole-season rows; NULL win shares count as 0."""
    stints = collapse_copies(player_advanced, {"ws": F.max("ws")})
    ws = F.coalesce(F.nanvl("ws", F.lit(0.0)), F.lit(0.0))
    careers = whole_season_rows(stints, ["ws"]).groupBy("player_id").agg(
        F.count(F.lit(1)).alias("career_seasons"), F.sum(ws).alias("career_ws"), F.max("season").alias("last_season"),
        F.sort_array(F.collect_list(ws), asc=False).alias("seasons"),
    )
    return careers.withColumns({
        "log_ws": F.signum("career_ws") * F.log1p(F.abs("career_ws")),
        "best_ws": F.col("seasons")[0],
        "three_best": F.aggregate(F.slice("seasons", 1, 3), F.lit(0.0), lambda a, b: a + b),
        "ws_per_season": F.col("career_ws") / F.col("career_seasons"),
    }).drop("seasons")


def hall_of_fame_forecast(player_careers: DataFrame, player_advanced: DataFrame,
                          since: int = TARGET_SEASON) -> Forecast:
    """The chance of the Hall of Fame for every player with a whole season in ``since`` or later.

    A logistic regression learns from players whose last whole season was
    earlier; the flags of the listed players, whose careers may still run, play
    no part. If all flags to learn from are equal, so are the chances (1 or 0),
    and without any they are 0.
    """
    players = materialize(career_measures(player_advanced).join(players_with_known_hof(player_careers), "player_id"))
    ended, listed = players.where(F.col("last_season") < since), players.where(F.col("last_season") >= since)
    flags = {row.hof for row in ended.select("hof").distinct().collect()}
    if len(flags) < 2:
        model, scored = None, listed.withColumn("chance", F.lit(1.0 if flags == {True} else 0.0))
    else:
        learner = LogisticRegression(featuresCol="inputs", labelCol="label", probabilityCol="chances", regParam=0.001)
        assembler = VectorAssembler(inputCols=list(CAREER_INPUTS), outputCol="inputs")
        model = Pipeline(stages=[assembler, learner]).fit(ended.withColumn("label", F.col("hof").cast("double")))
        scored = model.transform(listed).withColumn("chance", vector_to_array("chances")[1])
    return Forecast(model, scored.select("player_id", "career_seasons", "career_ws", "hof", "chance"))


# --------------------------------------------------------------------------
# Team wins


def win_rates(team_season_stats: DataFrame) -> DataFrame:
    """The largest share of wins per team and season; NULL without wins or games."""
    return team_season_stats.groupBy("TeamId", F.col("Season").alias("season")).agg(
        F.max(F.try_divide(F.col("Wins").cast("double"), "GamesPlayed")).alias("win_rate"))


def roster_values(player_advanced: DataFrame, lookup: DataFrame, seasons: int = 3) -> DataFrame:
    """The mean worth of each team's players, by what they did in the ``seasons`` before.

    A player is worth the mean win shares of those seasons, over all teams; players
    without any are left out of the mean. The season itself only tells who played where.
    """
    is_total = F.col("tm") == MULTI_TEAM
    stints = collapse_copies(player_advanced, {"ws": F.max(F.nanvl("ws", F.lit(None)))})
    yearly = stints.groupBy("player_id", "season").agg(
        F.coalesce(F.max(F.when(is_total, F.col("ws"))), F.sum(F.when(~is_total, F.col("ws")))).alias("ws"),
        F.collect_set(F.when(~is_total, F.col("tm"))).alias("teams"))
    earlier = Window.partitionBy("player_id").orderBy("season").rangeBetween(-seasons, -1)
    played = yearly.withColumn("worth", F.avg("ws").over(earlier)).select(
        "season", "worth", F.explode("teams").alias("TeamNameShort"))
    codes = bounded_broadcast(lookup.select("TeamId", "TeamNameShort", F.col("Season").alias("season")).distinct())
    return played.join(codes, ["TeamNameShort", "season"]).groupBy("TeamId", "season").agg(F.avg("worth").alias("worth"))


def team_wins_forecast(team_season_stats: DataFrame, player_advanced: DataFrame, lookup: DataFrame,
                       target: int = TARGET_SEASON) -> Forecast:
    """The share of wins in season ``target`` of every team that plays in it, from 0 to 1.

    A ridge regression learns from all earlier seasons how a team's last two records, and
    how far its roster's worth is above the season's average, turn into wins. The record of
    the target season is only set beside the forecast. A new team starts from an even
    record. Without earlier seasons to learn from, the last record is the forecast.
    """
    years = Window.partitionBy("TeamId").orderBy("season")

    def rate(years_before: int) -> Column:
        return F.max("win_rate").over(years.rangeBetween(-years_before, -years_before))

    rates = win_rates(team_season_stats.where(F.col("Season") <= target))
    worth = roster_values(player_advanced.where(F.col("season") <= target), lookup)
    known_rate = F.coalesce("prev_win_rate", F.lit(0.5))
    above = F.col("worth") - F.avg("worth").over(Window.partitionBy("season"))
    rows = materialize(
        rates.withColumns({"prev_win_rate": rate(1), "rate_before": rate(2)}).join(worth, ["TeamId", "season"], "left")
        .withColumns({
            "known_rate": known_rate,
            "rate_before": F.coalesce("rate_before", known_rate),
            "roster_value": F.coalesce(above, F.lit(0.0)),
            "is_new": F.col("prev_win_rate").isNull().cast("double"),
        }))
    past = rows.where((F.col("season") < target) & F.col("win_rate").isNotNull())
    current = rows.where(F.col("season") == target)
    model, forecast = None, current.withColumn("predicted", F.col("known_rate"))
    if not past.isEmpty():
        learner = LinearRegression(featuresCol="inputs", labelCol="win_rate", predictionCol="predicted",
                                   regParam=0.001, solver="normal")
        model = Pipeline(stages=[VectorAssembler(inputCols=list(WINS_INPUTS), outputCol="inputs"), learner]).fit(past)
        forecast = model.transform(current)
    return Forecast(model, forecast.select(
        "TeamId", F.col("season").cast("int").alias("season"), "prev_win_rate", F.col("win_rate").alias("actual_win_rate"),
        F.least(F.greatest("predicted", F.lit(0.0)), F.lit(1.0)).alias("predicted_win_rate")))
