import math
import random

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from hoopstack import jobs
from hoopstack.plans import model as md


def test_metrics_of_a_fixed_score(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 0.25), (0.5, 0.25), (1.0, 0.5)], "label double, score double")
    m = md.regression_metrics(df).first()
    assert m["n"] == 4
    assert math.isclose(m["mae"], 0.25)
    assert math.isclose(m["mse"], 0.09375)
    assert math.isclose(m["rmse"], 0.306186, rel_tol=1e-5)
    assert math.isclose(m["r2"], 0.454545, rel_tol=1e-5)
    for metric in ("mae", "mse", "rmse", "r2"):
        ev = RegressionEvaluator(labelCol="label", predictionCol="score", metricName=metric).evaluate(df)
        assert math.isclose(ev, m[metric], rel_tol=1e-9)


def test_r2_is_null_for_constant_labels_and_empty_input(spark):
    const = spark.createDataFrame([(0.5, 0.1), (0.5, 0.9)], "label double, score double")
    assert md.regression_metrics(const).first()["r2"] is None
    empty = const.limit(0)
    row = md.regression_metrics(empty).first()
    assert row["n"] == 0 and row["mae"] is None and row["r2"] is None


def test_split_is_disjoint_and_covers_non_null_seasons(spark):
    df = spark.createDataFrame([(2020,), (2022,), (2023,), (None,)], "Season int")
    tagged = {r["Season"]: r["split"] for r in md.holdout_split(df, 2022).collect()}
    assert tagged == {2020: "train", 2022: "test", 2023: "train"}
    past = {r["Season"]: r["split"] for r in md.holdout_split(df, 2022, past_only=True).collect()}
    assert past == {2020: "train", 2022: "test"}


def test_feature_array_narrows_then_fills(spark):
    cols = {name: F.lit(None).cast("float") for name in md.FEATURES}
    cols["ValueOverReplacementPlayer"] = F.lit(0.1).cast("double")
    cols["WinShares"] = F.lit(float("nan")).cast("double")
    df = spark.range(1).select(
        F.lit(1).cast("bigint").alias("PlayerId"), F.lit(2000).alias("Season"), F.lit("T").alias("TeamId"),
        F.lit(None).cast("string").alias("Award"), F.lit(0.5).cast("float").alias("Share"),
        *[c.alias(n) for n, c in cols.items()])
    row = md.feature_vectors(df).first()
    assert len(row["features"]) == 11
    assert row["features"][0] == float(__import__("numpy").float32(0.1))
    assert row["features"][2] == 0.0 and row["features"][1] == 0.0


def test_empty_training_split_names_the_season(spark):
    rows = spark.createDataFrame([(1, 2022, "T", None, 0.0, [0.0] * 11)],
                                 "PlayerId bigint, Season int, TeamId string, Award string, label float, "
                                 "features array<double>")
    with pytest.raises(ValueError, match="2022"):
        md.fit_forest(rows.filter("Season != 2022"), holdout=2022)


def test_forest_beats_the_mean_on_a_planted_signal(spark):
    # Made-up rows: the label is a step function of the first feature.
    data = [(i, 2000 + i % 10, "T", None, float(1.0 if i % 7 < 3 else 0.0),
             [float(i % 7)] + [float((i * 13) % 5)] * 10) for i in range(700)]
    rows = spark.createDataFrame(data, "PlayerId bigint, Season int, TeamId string, Award string, "
                                       "label float, features array<double>")
    train, test = rows.filter("Season < 2008"), rows.filter("Season >= 2008")
    model = md.fit_forest(train, md.ForestSettings(num_trees=10, max_depth=4))
    scored = md.score_rows(model, test)
    forest = md.regression_metrics(scored).first()["mse"]
    mean = train.agg(F.avg("label")).first()[0]
    baseline = md.regression_metrics(test.withColumn("score", F.lit(mean))).first()["mse"]
    assert forest < 0.5 * baseline
    lo, hi = train.agg(F.min("label"), F.max("label")).first()
    assert scored.filter((F.col("score") < lo) | (F.col("score") > hi)).count() == 0


def test_train_and_evaluate_on_real_tables(spark, sf_tiny):
    result = md.train_and_evaluate(jobs.award_dataset_frames(spark, sf_tiny),
                                   settings=md.ForestSettings(num_trees=5, max_depth=3))
    m = result.metrics.first()
    assert m["n_train"] == result.n_train and m["n_test"] == result.n_test
    assert m["n_train"] > 0
    if m["rmse"] is not None:
        assert math.isclose(m["rmse"], math.sqrt(m["mse"]))
    lo, hi = result.rows.filter("split = 'train'").agg(F.min("label"), F.max("label")).first()
    assert result.predictions.filter((F.col("score") < lo) | (F.col("score") > hi)).count() == 0


def test_feature_importance_ranks_all_features(spark, sf_tiny):
    result = md.train_and_evaluate(jobs.award_dataset_frames(spark, sf_tiny),
                                   settings=md.ForestSettings(num_trees=5, max_depth=3))
    rows = md.feature_importance(spark, result.model).collect()
    assert sorted(r["feature"] for r in rows) == sorted(md.FEATURES)
    assert sorted(r["rank"] for r in rows) == list(range(1, 12))
    total = sum(r["importance"] for r in rows)
    assert total == 0 or math.isclose(total, 1.0, rel_tol=1e-6)


def test_saved_model_scores_identically(spark, sf_tiny, tmp_path):
    result = md.train_and_evaluate(jobs.award_dataset_frames(spark, sf_tiny),
                                   settings=md.ForestSettings(num_trees=5, max_depth=3))
    out = md.save_and_reload(result, str(tmp_path / "model")).first()
    assert out["max_abs_diff"] == 0.0 and out["n_scored"] == result.n_test
    with pytest.raises(Exception):
        result.model.write().save(str(tmp_path / "model"))


def test_gain_limits_agree_with_plain_resampling(spark):
    rng = random.Random(8)
    rows = [(season, rng.random(), rng.random(), 0.5) for season in range(2016, 2026) for _ in range(season - 2010)]
    scored = spark.createDataFrame(rows, "Season int, label double, score double, guess double")
    found = {row.season: row for row in md.gain_over_guess(scored).collect()}
    assert len(found) == 11
    sums = {}
    for season, label, score, guess in rows:
        n, total = sums.get(season, (0, 0.0))
        sums[season] = n + 1, total + (guess - label) ** 2 - (score - label) ** 2
    for season, (n, total) in sums.items():
        assert (found[season].n_test, found[season].low) == (n, None)
        assert found[season].gain == pytest.approx(total / n)
    gains = []
    for _ in range(20_000):
        drawn = rng.choices(list(sums.values()), k=len(sums))
        gains.append(sum(total for _, total in drawn) / sum(n for n, _ in drawn))
    gains.sort()
    low, high = gains[500], gains[19_499]
    assert found[None].gain == pytest.approx(sum(t for _, t in sums.values()) / len(rows))
    assert found[None].low == pytest.approx(low, abs=(high - low) / 20)
    assert found[None].high == pytest.approx(high, abs=(high - low) / 20)
    assert md.gain_over_guess(scored.limit(0)).collect() == []
