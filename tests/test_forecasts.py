import pytest
from pyspark.sql import functions as F

from hoopstack.plans import forecasts
from hoopstack.plans import warehouse as wh
from hoopstack.sources.raw import RawTables


@pytest.fixture(scope="module")
def raw(spark, sf_small):
    return RawTables(spark, sf_small)


def test_projection_beats_the_last_rating_and_ignores_the_target(spark, raw):
    advanced = raw.player_advanced
    found = forecasts.next_season_projection(advanced)
    rows = {r.player_id: r for r in found.rows.collect()}
    assert found.model is not None
    known = [r for r in rows.values() if r.actual_per is not None]
    assert len(known) >= 100

    def error(name):
        return sum((r[name] - r.actual_per) ** 2 for r in known)

    assert error("predicted_per") < error("prev_per")
    # Other ratings in the target season and later change nothing but what is set beside the projection.
    changed = advanced.withColumn("per", F.when(F.col("season") >= 2022, F.lit("99.5")).otherwise(F.col("per")))
    again = {r.player_id: r for r in forecasts.next_season_projection(changed).rows.collect()}
    assert again.keys() == rows.keys()
    for player, row in rows.items():
        assert again[player].predicted_per == pytest.approx(row.predicted_per)
        assert again[player].actual_per in (99.5, None)


def test_history_holds_neighbouring_seasons_only(spark, raw):
    made_up = [(1, 7, 2000, "A", "10.0"), (2, 7, 2001, "A", "12.0"), (3, 7, 2003, "A", "NA"), (4, 7, 2004, "A", "15.0"),
               (5, 7, 2005, "TOT", "16.0"), (6, 7, 2005, "B", "1.0"), (6, 7, 2005, "B", "1.0")]
    rows = spark.createDataFrame(made_up, "seas_id long, player_id long, season int, tm string, per string").selectExpr(
        "*", "1000D AS mp", "1L AS experience")
    found = {r.season: (r.per, r.before, r.two_before, r.next_per) for r in forecasts.rating_history(rows).collect()}
    assert found == {2000: (10, 10, 10, 12), 2001: (12, 10, 10, None), 2004: (15, 15, 15, 16), 2005: (16, 15, 15, None)}
    # Nothing to learn from: the last rating is projected.
    only = forecasts.next_season_projection(rows.where("season > 2003"), 2005)
    assert only.model is None
    assert [tuple(r) for r in only.rows.collect()] == [(7, 2005, 15.0, 16.0, 15.0)]
    assert forecasts.next_season_projection(rows.limit(0)).rows.collect() == []


def test_hall_of_fame_chances(spark, raw, sf_large):
    large = RawTables(spark, sf_large)
    found = forecasts.hall_of_fame_forecast(large.player_careers, large.player_advanced)
    rows = found.rows.collect()
    assert found.model is not None and all(0 <= r.chance <= 1 for r in rows)
    members, others = ([r.chance for r in rows if r.hof is flag] for flag in (True, False))
    assert len(members) >= 10 and len(others) >= 10
    ordered = sum((a > b) + (a == b) / 2 for a in members for b in others)
    assert ordered >= 0.8 * len(members) * len(others)


def test_flags_of_listed_players_play_no_part(spark, raw):
    listed = raw.player_advanced.where("season >= 2022").select("player_id").distinct().withColumn("is_listed", F.lit(True))
    turned = raw.player_careers.join(listed, "player_id", "left").withColumn(
        "hof", F.when(F.col("is_listed"), ~F.col("hof")).otherwise(F.col("hof")))
    chances = [
        {r.player_id: r.chance for r in forecasts.hall_of_fame_forecast(careers, raw.player_advanced).rows.collect()}
        for careers in (raw.player_careers, turned)]
    assert chances[0] == pytest.approx(chances[1])
    for flag, chance in ((True, 1.0), (False, 0.0)):
        same = turned.withColumn("hof", F.lit(flag))
        rows = forecasts.hall_of_fame_forecast(same, raw.player_advanced).rows
        assert {r.chance for r in rows.select("chance").distinct().collect()} == {chance}


def test_wins_forecast_beats_the_last_record_and_ignores_the_target(spark, raw):
    team = wh.build_team_tables(raw.team_summaries, raw.team_abbrevs)
    records = team.team_season_stats
    found = forecasts.team_wins_forecast(records, raw.player_advanced, team.lookup)
    rows = {r.TeamId: r for r in found.rows.collect()}
    assert found.model is not None and len(rows) == found.rows.count()
    assert rows.keys() == {r.TeamId for r in records.where("Season = 2022").select("TeamId").collect()}
    assert all(0 <= r.predicted_win_rate <= 1 for r in rows.values())
    known = [r for r in rows.values() if None not in (r.actual_win_rate, r.prev_win_rate)]
    assert len(known) >= 20

    def error(name):
        return sum((r[name] - r.actual_win_rate) ** 2 for r in known)

    assert error("predicted_win_rate") < error("prev_win_rate")
    # Results of the target season and later play no part.
    late = F.col("season") >= 2022
    advanced = raw.player_advanced.withColumn("ws", F.when(late, F.lit(50.0)).otherwise(F.col("ws")))
    changed = records.withColumn("Wins", F.when(F.col("Season") >= 2022, 0).otherwise(F.col("Wins")))
    for r in forecasts.team_wins_forecast(changed, advanced, team.lookup).rows.collect():
        assert r.predicted_win_rate == pytest.approx(rows[r.TeamId].predicted_win_rate)


def test_rosters_are_valued_by_earlier_seasons(spark):
    # Made-up stints: player 1 is traded in 2001, player 3 is new in 2002.
    made_up = [(1, 1, 2000, "A", 4.0), (2, 1, 2001, "TOT", 8.0), (3, 1, 2001, "A", 3.0), (4, 1, 2001, "B", 5.0),
               (5, 1, 2002, "B", 99.0), (6, 2, 2001, "B", 2.0), (6, 2, 2001, "B", 2.0), (7, 2, 2002, "B", None), (8, 3, 2002, "B", 50.0)]
    rows = spark.createDataFrame(made_up, "seas_id long, player_id long, season int, tm string, ws double")
    lookup = spark.createDataFrame([(team * 2, team, year) for team in "AB" for year in (2000, 2001, 2002)] * 2,
                                   "TeamId string, TeamNameShort string, Season int")
    found = {(r.TeamId, r.season): r.worth for r in forecasts.roster_values(rows, lookup).collect()}
    assert found == {("AA", 2000): None, ("AA", 2001): 4.0, ("BB", 2001): 4.0, ("BB", 2002): 4.0}
