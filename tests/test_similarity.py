import numpy as np
from pyspark.sql import functions as F

from hoopstack import jobs
from hoopstack.plans import similarity as sim


def _brute_force(points, k=5):
    by_season = {}
    for r in points:
        by_season.setdefault(r.Season, []).append(r)
    truth = {}
    for season, rows in by_season.items():
        z = np.array([r.z for r in rows])
        for i, r in enumerate(rows):
            d = np.sqrt(((z - z[i]) ** 2).sum(1))
            order = sorted((j for j in range(len(rows)) if j != i),
                           key=lambda j: (d[j], rows[j].PlayerId, rows[j].TeamId))[:k]
            truth[(r.PlayerId, season, r.TeamId)] = [(rows[j].PlayerId, rows[j].TeamId) for j in order]
    return truth


def test_exact_and_approximate_neighbours(spark, odd_dir):
    dataset = jobs.award_dataset_frames(spark, odd_dir)
    points = sim.stint_points(dataset).collect()
    truth = _brute_force(points)
    exact = {}
    for r in sim.nearest_stints(dataset).collect():
        exact.setdefault((r.PlayerId, r.Season, r.TeamId), []).append((r.neighbor_rank, r.neighbor_player_id,
                                                                        r.neighbor_team_id))
    for key, want in truth.items():
        assert [(p, t) for _, p, t in sorted(exact.get(key, []))] == want, key
    approx = {}
    for r in sim.approx_nearest_stints(dataset).collect():
        approx.setdefault((r.PlayerId, r.Season, r.TeamId), set()).add((r.neighbor_player_id, r.neighbor_team_id))
    hits = sum(len(approx.get(k, set()) & set(v)) for k, v in truth.items())
    assert hits >= 0.8 * sum(len(v) for v in truth.values())
    for key, want in truth.items():
        if want:
            assert approx.get(key)


def test_exact_neighbours_with_small_parts(spark, odd_dir):
    # Small parts cut every season several times before its groups are compared.
    dataset = jobs.award_dataset_frames(spark, odd_dir)
    truth = _brute_force(sim.stint_points(dataset).collect())
    exact = {}
    for r in sim.nearest_stints(dataset, task_points=3, settled=1.0).collect():
        exact.setdefault((r.PlayerId, r.Season, r.TeamId), []).append((r.neighbor_rank, r.neighbor_player_id,
                                                                        r.neighbor_team_id))
    for key, want in truth.items():
        assert [(p, t) for _, p, t in sorted(exact.get(key, []))] == want, key


def test_recall_holds_in_a_season_of_all_points(spark, sf_large):
    # Every stint of every season in one: about fifty times as many points as a season has.
    points = sim.stint_points(jobs.award_dataset_frames(spark, sf_large))
    pooled = points.withColumn("TeamId", F.concat_ws("-", "TeamId", "Season")).withColumn("Season", F.lit(0)).checkpoint()
    found = {}
    for r in sim.near_points(pooled, task_points=3000).collect():
        found.setdefault((r.PlayerId, r.TeamId), set()).add((r.neighbor_player_id, r.neighbor_team_id))
    rows = pooled.collect()
    z = np.array([r.z for r in rows])
    asked = range(0, len(rows), 10)
    hits = 0
    for i in asked:
        away = ((z - z[i]) ** 2).sum(1)
        away[i] = np.inf
        nearest = {(rows[j].PlayerId, rows[j].TeamId) for j in np.argsort(away)[:5]}
        hits += len(nearest & found[rows[i].PlayerId, rows[i].TeamId])
    assert len(rows) > 5000
    assert hits >= 0.8 * 5 * len(asked)


def _scattered_points(spark, count):
    return spark.range(count).select(
        F.col("id").alias("PlayerId"), F.lit(2000).alias("Season"), F.lit("NBA-A").alias("TeamId"),
        F.array(*[F.rand(i) for i in range(11)]).alias("z"))


def test_a_season_that_fits_one_task_is_shuffled_once(spark):
    points = _scattered_points(spark, 300)
    assert sim._parts(points, 4, 300).count() == 300
    assert sim._parts(points, 4, 100).count() == 1200


def test_exact_neighbours_over_many_bands(spark, monkeypatch):
    points = _scattered_points(spark, 300).checkpoint()
    monkeypatch.setattr(sim, "stint_points", lambda dataset: points)
    truth = _brute_force(points.collect())
    found = {}
    for r in sim.nearest_stints(None, band_points=40, visiting_points=100).collect():
        found.setdefault((r.PlayerId, r.Season, r.TeamId), []).append((r.neighbor_rank, r.neighbor_player_id, r.neighbor_team_id))
    assert {key: [(p, t) for _, p, t in sorted(rows)] for key, rows in found.items()} == truth


def test_points_go_to_each_band_once(spark, monkeypatch):
    points = _scattered_points(spark, 50).checkpoint()
    monkeypatch.setattr(sim, "stint_points", lambda dataset: points)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(limit)
    spark.conf.set(limit, -1)  # joins these few points as it joins many
    try:
        plan = sim.nearest_stints(None)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, usual)
    # Points to their parts, links to their points, points to their radius and to the bands, pairs to their points.
    assert plan.count("Exchange hashpartitioning") == 5


def test_a_pair_found_twice_counts_once(spark):
    schema = "PlayerId long, Season int, TeamId string, n_player long, n_team string, distance double"
    pairs = spark.createDataFrame([
        (1, 2000, "A", 2, "A", 0.5), (1, 2000, "A", 3, "A", 0.5), (1, 2000, "A", 2, "A", 0.5), (1, 2000, "A", None, "A", 0.5),
        (1, 2000, "A", None, "A", 0.5), (1, 2000, "A", 2, "B", 0.5), (2, 2000, "A", 2, "B", 0.5), (None, 2000, "A", 1, "A", 0.0)], schema)
    once = pairs.dropDuplicates(["PlayerId", "Season", "TeamId", "n_player", "n_team"])
    found = sim._without_repeats(pairs)
    assert sorted(map(str, found.collect())) == sorted(map(str, once.collect()))
