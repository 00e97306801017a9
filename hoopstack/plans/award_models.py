"""One vote-share forest per major award, each with the candidates of its award.

Stints meet their measures once, under the rules that all awards share, and are
written to the checkpoint folder. Each award then picks its candidates there and
joins its own votes, so the large tables are read and shuffled once for all awards.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopstack.plans import award_dataset as ad
from hoopstack.plans import model as md


@dataclass(frozen=True)
class Candidates:
    """Who can win an award: a playing role, and rookies only if so marked."""

    rules: ad.Eligibility = ad.Eligibility()
    rookies_only: bool = False


# What every candidate meets, whatever the role.
ANY_ROLE = ad.Eligibility(min_minutes_per_game=None, min_start_ratio=None)
RESERVES = ad.Eligibility(min_minutes_per_game=None, min_start_ratio=None, below_start_ratio=0.5)

MAJOR_AWARDS: dict[str, Candidates] = {
    "nba mvp": Candidates(),
    "dpoy": Candidates(),
    "nba roy": Candidates(rookies_only=True),
    "smoy": Candidates(RESERVES),
    "mip": Candidates(),
}

METRICS = ("mae", "mse", "rmse", "r2")
REPORT = ("award string, n_train bigint, n_test bigint, voted_train bigint, voted_test bigint, "
          "mae double, mse double, rmse double, r2 double")


@dataclass
class AwardModels:
    """The fitted forest of every award that had rows to learn from, and one report row per award."""

    models: dict[str, RandomForestRegressionModel]
    report: DataFrame


def rookie_seasons(player_per_game: DataFrame) -> DataFrame:
    """The players and seasons with a per-game row of a first season."""
    return player_per_game.filter(F.col("experience") == 1).select(
        F.col("player_id").alias("PlayerId"), F.col("season").alias("Season")).distinct()


def candidate_stints(stints: DataFrame, rookies: DataFrame, candidates: Candidates) -> DataFrame:
    """The measured stints whose players can win the award."""
    able = stints.filter(candidates.rules.role())
    return able.join(rookies, ["PlayerId", "Season"], "left_semi") if candidates.rookies_only else able


def award_models(stints: DataFrame, award_shares: DataFrame, rookies: DataFrame,
                 awards: Mapping[str, Candidates] = MAJOR_AWARDS, holdout: int = md.HOLDOUT_SEASON,
                 settings: md.ForestSettings = md.ForestSettings()) -> AwardModels:
    """Fit and evaluate one forest per award.

    ``stints`` are measured stints under :data:`ANY_ROLE`. Only votes for the award itself
    are joined. An award without rows to learn from has no model; without them, or without
    held-out rows, its metrics are NULL.
    """
    stints = md.materialize(stints)
    models, report = {}, []
    for award, candidates in awards.items():
        dataset = ad.with_votes(candidate_stints(stints, rookies, candidates), award_shares, award, True)
        split = md.split_column(holdout)
        rows = md.materialize(md.feature_vectors(md.holdout_split(dataset, holdout)).withColumn("split", split))
        counts = {r.split: (r.n, r.voted) for r in rows.groupBy("split").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") > 0).alias("voted")).collect()}
        (n_train, voted_train), (n_test, voted_test) = (counts.get(name, (0, 0)) for name in (md.TRAIN, md.TEST))
        metrics = dict.fromkeys(METRICS)
        if n_train:
            models[award] = md.fit_forest(rows.filter(F.col("split") == md.TRAIN), settings, holdout)
        if n_train and n_test:
            scored = md.score_rows(models[award], rows.filter(F.col("split") == md.TEST))
            metrics = md.regression_metrics(scored).first().asDict()
        report.append((award, n_train, n_test, voted_train, voted_test, *[metrics[name] for name in METRICS]))
    return AwardModels(models, stints.sparkSession.createDataFrame(report, REPORT))
