"""A hand-sized warehouse whose expected results are worked out by hand.

All rows are made up for the test. Every raw column not named in a row gets
the value 1 (text '1' for string measures).
"""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StringType

from hoopstack.plans import audits
from hoopstack.plans import award_dataset as ad
from hoopstack.plans import model as md
from hoopstack.plans import warehouse as wh
from hoopstack.sources.raw import read_raw

TEAMS = [
    # season, lg, team, summary code, playoffs, w, l, n_rtg, canonical code
    (2021, "NBA", "Alpha", "XXX", True, "23", "17", "2.5", "AAA"),
    (2022, "NBA", "Alpha", "AAA", True, "50", "32", "3.0", "AAA"),
    (2023, "NBA", "Alpha", "AAA", False, "41", "41", "NA", "AAA"),
    (2022, "NBA", "Beta", "BBB", False, "30", "52", "-3.0", "BBB"),
    (2021, "ABA", "Gamma", "CCC", False, "20", "20", "0.0", "CCC"),
    (2022, "NBA", "Orphan", "ZZZ", False, "1", "81", "-9.0", None),
    (2022, "NBA", "League Average", "NA", False, "NA", "NA", "NA", "AVG"),
]

STINTS = [
    # player_id, season, tm, g, gs, mp_per_game, missing from
    (1, 2022, "AAA", 80, "80", "35.0", None),
    (2, 2022, "BBB", 41, "21", "20.0", None),
    (3, 2022, "BBB", 40, "40", "30.0", None),
    (4, 2022, "AAA", 80, "39", "30.0", None),
    (5, 2022, "AAA", 80, "80", "19.9", None),
    (6, 2021, "AAA", 40, "NA", "30.0", None),
    (7, 2021, "AAA", 40, "20", "30.0", "pbp"),
    (8, 2021, "CCC", 40, "40", "30.0", None),
    (9, 2022, "AAA", 80, "80", "30.0", "advanced"),
    (10, 2022, "TOT", 80, "80", "30.0", None),
    (10, 2022, "AAA", 50, "50", "30.0", None),
    (10, 2022, "BBB", 30, "30", "30.0", None),
    (11, 2022, "AAA", 0, "0", "25.0", None),
    (12, 2023, "AAA", 82, "82", "36.0", None),
]

AWARDS = [
    (1, 2022, "AAA", "nba mvp", 0.875, True),
    (1, 2022, "AAA", "dpoy", 0.25, False),
    (7, 2021, "AAA", "dpoy", 0.75, True),
    (10, 2022, "TOT", "nba mvp", 0.125, False),
    (12, 2023, "AAA", "nba mvp", 0.5, None),
]


def _default(dtype):
    if isinstance(dtype, StringType):
        return "1"
    if isinstance(dtype, BooleanType):
        return False
    if isinstance(dtype, (IntegerType, LongType)):
        return 1
    if isinstance(dtype, DoubleType):
        return 1.0
    return None


def _rows(spark, template, values):
    """Rows with ``template``'s schema: the given values, 1 everywhere else."""
    schema = template.schema
    rows = [tuple(v.get(f.name, _default(f.dataType)) for f in schema) for v in values]
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def raw(spark, sf_tiny):
    def build(extra_teams=()):
        tables = {name: read_raw(spark, sf_tiny, name) for name in
                  ("team_summaries", "team_abbrevs", "player_careers", "award_shares",
                   "player_advanced", "player_play_by_play", "player_per_game")}
        teams = list(TEAMS) + list(extra_teams)
        summaries = _rows(spark, tables["team_summaries"], [
            {"season": s, "lg": lg, "team": t, "abbreviation": a, "playoffs": p, "w": w, "l": l, "n_rtg": n}
            for s, lg, t, a, p, w, l, n, _ in teams])
        abbrevs = _rows(spark, tables["team_abbrevs"], [
            {"season": s, "lg": lg, "team": t, "abbreviation": c, "playoffs": p}
            for s, lg, t, _, p, _, _, _, c in teams if c is not None])
        careers = _rows(spark, tables["player_careers"], [
            {"player_id": i, "player": f"Player {i}", "hof": False} for i in range(1, 13)])

        def stint(pid, season, tm, g, **more):
            return {"seas_id": pid * 10000 + season, "player_id": pid, "season": season, "tm": tm,
                    "g": g, "lg": "NBA", "player": f"Player {pid}", **more}

        per_game = _rows(spark, tables["player_per_game"], [
            stint(p, s, tm, g, gs=gs, mp_per_game=mp) for p, s, tm, g, gs, mp, _ in STINTS])
        advanced = _rows(spark, tables["player_advanced"], [
            stint(p, s, tm, g) for p, s, tm, g, _, _, miss in STINTS if miss != "advanced"])
        pbp = _rows(spark, tables["player_play_by_play"], [
            stint(p, s, tm, g) for p, s, tm, g, _, _, miss in STINTS if miss != "pbp"])
        awards = _rows(spark, tables["award_shares"], [
            {"player_id": p, "season": s, "tm": tm, "award": a, "share": sh, "winner": w,
             "seas_id": p * 10000 + s, "player": f"Player {p}"}
            for p, s, tm, a, sh, w in AWARDS])
        team = wh.build_team_tables(summaries, abbrevs)
        facts = {
            "teams": team.teams,
            "team_season_stats": team.team_season_stats,
            "players": wh.build_players(careers),
            "awards": wh.build_award_shares(awards, team.lookup),
            "advanced": wh.build_advanced_stats(advanced, team.lookup),
            "pbp": wh.build_play_by_play_stats(pbp, team.lookup),
            "stats": wh.build_player_season_stats(per_game, team.lookup),
        }
        facts["dataset"] = ad.build_award_dataset(
            facts["stats"], facts["advanced"], facts["pbp"], facts["team_season_stats"],
            facts["teams"], facts["awards"])
        return facts
    return build


def test_table_sizes_and_keys(raw):
    t = raw()
    counts = {k: v.count() for k, v in t.items() if k != "dataset"}
    assert counts == {"teams": 3, "team_season_stats": 5, "players": 12, "awards": 4,
                      "advanced": 12, "pbp": 12, "stats": 13}
    ids = {r.TeamName: r.TeamId for r in t["teams"].collect()}
    assert ids == {"Alpha": "4E4241414141", "Beta": "4E4241424242", "Gamma": "414241434343"}
    na = t["team_season_stats"].filter("Season = 2023").first()
    assert na.NetRating is None and na.GamesPlayed == 82


def test_award_dataset_rows(raw):
    rows = raw()["dataset"].collect()
    got = sorted((r.PlayerId, r.Season, r.WinPercentage, r.Share, r.Award, r.WonAward) for r in rows)
    assert got == sorted([
        (1, 2022, 0.61, 0.875, "nba mvp", True),
        (1, 2022, 0.61, 0.0, "dpoy", False),
        (2, 2022, 0.37, 0.0, None, False),
        (7, 2021, 0.58, 0.0, "dpoy", True),
        (10, 2022, 0.61, 0.0, None, False),
        (12, 2023, 0.5, 0.5, "nba mvp", False),
    ])
    seven = [r for r in rows if r.PlayerId == 7][0]
    assert seven.OnCourtPlusMinusPer100Poss is None


def test_accounts_of_every_stint(raw):
    t = raw()
    rows = audits.stint_accounts(
        t["stats"], t["advanced"], t["pbp"], t["team_season_stats"], t["teams"], t["awards"]).collect()
    # below minutes, starts, games, other league | eligible, at boundary | advanced, play-by-play, award, dataset rows
    assert {(r.PlayerId, r.TeamId[-2:]): tuple(r[4:]) for r in rows} == {
        (1, "41"): (0, 0, 0, 0, 1, 0, 1, 1, 2, 2),
        (2, "42"): (0, 0, 0, 0, 1, 1, 1, 1, 0, 1),
        (3, "42"): (0, 0, 1, 0, 0, 0, 1, 1, 0, 0),
        (4, "41"): (0, 1, 0, 0, 0, 0, 1, 1, 0, 0),
        (5, "41"): (1, 0, 0, 0, 0, 0, 1, 1, 0, 0),
        (6, "41"): (0, 1, 0, 0, 0, 0, 1, 1, 0, 0),
        (7, "41"): (0, 0, 0, 0, 1, 1, 1, 0, 1, 1),
        (8, "43"): (0, 0, 0, 1, 0, 0, 1, 1, 0, 0),
        (9, "41"): (0, 0, 0, 0, 1, 0, 0, 1, 0, 0),
        (10, "41"): (0, 0, 0, 0, 1, 0, 1, 1, 0, 1),
        (10, "42"): (0, 0, 1, 0, 0, 0, 1, 1, 0, 0),
        (11, "41"): (0, 1, 1, 0, 0, 0, 1, 1, 0, 0),
        (12, "41"): (0, 0, 0, 0, 1, 0, 1, 1, 1, 1),
    }
    doubled = raw([(2023, "NBA", "Beta Two", "BBB", False, "40", "42", "1.0", "BBB")])
    two = audits.stint_accounts(doubled["stats"], doubled["advanced"], doubled["pbp"], doubled["team_season_stats"],
                                doubled["teams"], doubled["awards"]).filter("PlayerId = 2").first()
    assert two.dataset_rows == 32


def test_split_of_the_golden_rows(raw):
    split = {(r.PlayerId, r.Award): r.split for r in md.holdout_split(raw()["dataset"]).collect()}
    assert split[(7, "dpoy")] == "train" and split[(12, "nba mvp")] == "train"
    assert split[(1, "nba mvp")] == "test" and split[(2, None)] == "test"


def test_code_with_two_names_multiplies_rows(raw):
    t = raw([(2023, "NBA", "Beta Two", "BBB", False, "40", "42", "1.0", "BBB")])
    assert t["teams"].count() == 4
    assert t["teams"].select("TeamId").distinct().count() == 3
    assert t["team_season_stats"].filter("Season = 2022 AND TeamId = '4E4241424242'").count() == 2
    assert t["stats"].filter("PlayerId = 2").count() == 2
    assert t["dataset"].filter("PlayerId = 2").count() == 32


def test_code_in_two_leagues_multiplies_facts(raw):
    t = raw([(2022, "ABA", "Delta", "BBB", False, "40", "42", "1.0", "BBB")])
    twos = t["stats"].filter("PlayerId = 2").select("TeamId").collect()
    assert sorted(r.TeamId for r in twos) == ["414241424242", "4E4241424242"]
    assert t["dataset"].filter("PlayerId = 2").count() == 1


def test_target_award_only_keeps_one_row_per_stint(raw):
    t = raw()
    rows = ad.build_award_dataset(
        t["stats"], t["advanced"], t["pbp"], t["team_season_stats"], t["teams"], t["awards"],
        target_award_only=True).collect()
    got = sorted((r.PlayerId, r.Season, r.Share, r.Award, r.WonAward) for r in rows)
    assert got == sorted([
        (1, 2022, 0.875, "nba mvp", True),
        (2, 2022, 0.0, None, False),
        (7, 2021, 0.0, None, False),
        (10, 2022, 0.0, None, False),
        (12, 2023, 0.5, "nba mvp", False),
    ])


def test_past_only_split_leaves_later_seasons_out(raw):
    rows = md.holdout_split(raw()["dataset"], 2022, past_only=True).collect()
    split = sorted((r.PlayerId, r.Season, r.split) for r in rows)
    assert split == [(1, 2022, "test"), (1, 2022, "test"), (2, 2022, "test"), (7, 2021, "train"),
                     (10, 2022, "test")]


def test_unique_team_dimension_names_by_latest_season(spark, raw, sf_tiny):
    extra = [(2023, "NBA", "Beta Two", "BBB", False, "40", "42", "1.0", "BBB")]
    teams = raw(extra)["teams"]
    assert teams.count() == 4
    # Rebuild the matched summaries the same way to name each key once.
    tables = {name: read_raw(spark, sf_tiny, name) for name in ("team_summaries", "team_abbrevs")}
    rows = list(TEAMS) + extra
    summaries = _rows(spark, tables["team_summaries"], [
        {"season": s, "lg": lg, "team": t, "abbreviation": a, "playoffs": p, "w": w, "l": l, "n_rtg": n}
        for s, lg, t, a, p, w, l, n, _ in rows])
    abbrevs = _rows(spark, tables["team_abbrevs"], [
        {"season": s, "lg": lg, "team": t, "abbreviation": c, "playoffs": p}
        for s, lg, t, _, p, _, _, _, c in rows if c is not None])
    unique = wh.unique_teams(wh.matched_team_summaries(summaries, abbrevs)).collect()
    assert sorted((r.TeamId, r.TeamName) for r in unique) == [
        ("414241434343", "Gamma"), ("4E4241414141", "Alpha"), ("4E4241424242", "Beta Two")]
