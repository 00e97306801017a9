import pytest

from hoopstack import jobs
from hoopstack.plans import warehouse as wh
from tests.compare import assert_same_rows

CASES = [
    (jobs.build_teams, wh.BUILD_TEAMS_SQL),
    (jobs.build_team_season_stats, wh.TEAM_SEASON_STATS_SQL),
    (jobs.team_season_lookup, wh.TEAM_SEASON_LOOKUP_SQL),
    (jobs.unique_team_dimension, wh.UNIQUE_TEAMS_SQL),
    (jobs.build_players, wh.PLAYERS_SQL),
    (jobs.build_award_shares, wh.AWARD_SHARES_SQL),
    (jobs.build_advanced_stats, wh.ADVANCED_STATS_SQL),
    (jobs.build_play_by_play_stats, wh.PLAY_BY_PLAY_STATS_SQL),
    (jobs.build_player_season_stats, wh.PLAYER_SEASON_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_builder_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


@pytest.mark.parametrize("job,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_builder_matches_sql(spark, sf_small, duck_small, job, sql):
    assert_same_rows(job(spark, sf_small), duck_small, sql)


def test_team_id_is_hex_of_league_then_code(spark):
    df = spark.createDataFrame([("NBA", "BOS"), ("NBA", None)], "lg string, code string")
    from hoopstack.functions import hex_surrogate_key
    got = [r[0] for r in df.select(hex_surrogate_key("lg", "code")).collect()]
    assert got == ["4E4241424F53", None]


def test_replaced_input_is_seen_in_the_same_session(spark, sf_tiny, tmp_path):
    for name in ("team_summaries", "team_abbrevs"):
        spark.read.parquet(f"{sf_tiny}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    before = jobs.build_team_season_stats(spark, str(tmp_path)).count()
    some = spark.read.parquet(f"{sf_tiny}/team_summaries.parquet").where("season >= 2015")
    some.write.mode("overwrite").parquet(f"{tmp_path}/team_summaries.parquet")
    assert 0 < jobs.build_team_season_stats(spark, str(tmp_path)).count() < before
