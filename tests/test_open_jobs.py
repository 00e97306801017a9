import math

from pyspark.sql import functions as F

from hoopstack import jobs
from hoopstack.plans import model as md
from hoopstack.plans import roles


def test_tuning_selects_one_setting(spark, sf_tiny):
    rows = md.tune_forest(jobs.award_dataset_frames(spark, sf_tiny), depths=(2, 3), tree_counts=(5,)).collect()
    assert len(rows) == 2
    chosen = [r for r in rows if r.selected]
    assert len(chosen) == 1
    assert chosen[0].cv_rmse == min(r.cv_rmse for r in rows)
    assert chosen[0].n_test is not None


def test_roles_label_every_usable_stint(spark, sf_small):
    raw_pbp = spark.read.parquet(f"{sf_small}/player_play_by_play.parquet")
    raw_adv = spark.read.parquet(f"{sf_small}/player_advanced.parquet")
    labelled = roles.player_roles(raw_pbp, raw_adv, k=4)
    points = roles.role_points(raw_pbp, raw_adv)
    assert labelled.count() == points.count()
    names = labelled.groupBy("role_id").agg(F.countDistinct("role").alias("n")).collect()
    assert len(names) == 4 and all(r.n == 1 for r in names)
    assert labelled.filter(F.col("role").isNull()).count() == 0


def test_backtest_winners_and_leaderboard(spark, sf_small):
    dataset = jobs.award_dataset_frames(spark, sf_small)
    settings = md.ForestSettings(num_trees=5, max_depth=3)
    metrics, scored = md.rolling_backtest(dataset, settings=settings)
    rows = metrics.collect()
    assert rows and all(2016 <= r.season <= 2025 for r in rows)
    for r in rows:
        assert r.n_test > 0 and r.n_train > 0
        assert math.isclose(r.rmse, math.sqrt(r.mse))
    hits = md.winner_hits(scored).collect()
    assert sorted(r.season for r in hits) == sorted(r.season for r in rows)
    for r in hits:
        if r.actual_player_id is None:
            assert r.hit is None
        else:
            assert r.hit == (r.actual_player_id == r.predicted_player_id)
    board = md.rank_candidates(dataset, settings=settings).collect()
    assert [r["rank"] for r in board] == list(range(1, len(board) + 1)) and len(board) <= 10
    scores = [r.score for r in board]
    assert scores == sorted(scores, reverse=True)
