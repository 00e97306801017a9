import pytest
from pyspark.sql import functions as F

from hoopstack import jobs
from hoopstack.plans import award_dataset as ad
from hoopstack.plans import award_models, drift
from hoopstack.plans import model as md
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def measured(spark):
    """Made-up stints of one season each: a starter, a rookie starter and a reserve, in 2021 and 2022."""
    rows = [(player, season, "T", 30.0 if starts else 12.0, 60, starts, 80)
            for season in (2021, 2022) for player, starts in ((1, 60), (2, 30), (3, 29))]
    stints = spark.createDataFrame(
        rows, "PlayerId long, Season int, TeamId string, MinutesPerGame double, GamesPlayed int, GamesStarted int, "
              "TeamGamesPlayed int")
    rest = [name for name in ad.DATASET_COLUMNS if name not in (*stints.columns, "Share", "Award", "WonAward")]
    return stints.withColumns({name: F.lit(1.0) for name in rest})


def test_each_award_has_its_own_candidates(spark, measured):
    rookies = award_models.rookie_seasons(spark.createDataFrame(
        [(2, 2021, 1), (2, 2021, 1), (2, 2022, 2), (3, 2022, 1)], "player_id long, season int, experience int"))

    def players(award):
        found = award_models.candidate_stints(measured, rookies, award_models.MAJOR_AWARDS[award])
        return sorted((r.PlayerId, r.Season) for r in found.collect())

    assert players("nba mvp") == players("dpoy") == players("mip") == [(1, 2021), (1, 2022), (2, 2021), (2, 2022)]
    assert players("smoy") == [(3, 2021), (3, 2022)]
    assert players("nba roy") == [(2, 2021)]


def test_awards_are_learned_apart(spark, measured):
    votes = spark.createDataFrame(
        [(1, 2021, "T", 0.5, "nba mvp", True), (1, 2021, "T", 0.9, "dpoy", True), (1, 2022, "T", 0.4, "nba mvp", True)],
        "PlayerId long, Season int, TeamId string, Share float, Award string, WonAward boolean")
    rookies = measured.where("PlayerId = 2 AND Season = 2022").select("PlayerId", "Season")
    found = award_models.award_models(measured, votes, rookies)
    rows = {r.award: r for r in found.report.collect()}
    assert {award: tuple(r)[1:5] for award, r in rows.items()} == {
        "nba mvp": (2, 2, 1, 1), "dpoy": (2, 2, 1, 0), "nba roy": (0, 1, 0, 0), "smoy": (1, 1, 0, 0), "mip": (2, 2, 0, 0)}
    assert set(found.models) == {"nba mvp", "dpoy", "smoy", "mip"}
    assert tuple(rows["nba roy"])[5:] == (None,) * 4
    assert rows["smoy"].mse == 0 and rows["nba mvp"].mae > 0


def test_mvp_rows_equal_those_of_the_dataset(spark, sf_tiny):
    report = {r.award: r for r in jobs.award_model_by_award(spark, sf_tiny).collect()}
    splits = md.holdout_split(jobs.award_dataset_target_only(spark, sf_tiny)).groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("Share") > 0).alias("voted"))
    counts = {r.split: (r.n, r.voted) for r in splits.collect()}
    mvp = report["nba mvp"]
    assert counts == {"train": (mvp.n_train, mvp.voted_train), "test": (mvp.n_test, mvp.voted_test)}


def test_drift_of_made_up_features(spark):
    nan = float("nan")
    rows = [(2020, 1.0, None), (2020, 2.0, 5.0), (2021, 3.0, nan), (2021, None, 5.0), (2022, 3.0, None), (2022, 4.0, nan)]
    dataset = spark.createDataFrame(rows, "Season int, a double, b double")
    found = {r.feature: tuple(r)[1:] for r in drift.feature_drift(dataset, features=("a", "b")).collect()}
    assert found["a"] == (0.25, 0.0, 2.0, 3.5, pytest.approx(2 / 3))
    assert found["b"] == (0.5, 1.0, 5.0, None, None)
    for none in (dataset.limit(0), dataset.where("Season IS NULL")):
        assert [tuple(r) for r in drift.feature_drift(none, features=("a",)).collect()] == [("a",) + (None,) * 5]


def test_drift_report(spark, sf_small, duck_small, odd_dir, duck_odd):
    assert_same_rows(jobs.feature_drift_report(spark, sf_small), duck_small, drift.FEATURE_DRIFT_SQL)
    assert_same_rows(jobs.feature_drift_report(spark, odd_dir), duck_odd, drift.FEATURE_DRIFT_SQL)
