import math

import pytest

from hoopstack import jobs
from hoopstack.plans import quality as qc
from hoopstack.plans import reports as rp
from tests.compare import assert_same_rows

CASES = [
    (jobs.award_winners_by_season, rp.AWARD_WINNERS_SQL),
    (jobs.top_vote_getters, rp.TOP_VOTE_GETTERS_SQL),
    (jobs.award_share_history, rp.AWARD_SHARE_HISTORY_SQL),
    (jobs.player_career_totals, rp.PLAYER_CAREER_TOTALS_SQL),
    (jobs.season_league_averages, rp.SEASON_LEAGUE_AVERAGES_SQL),
    (jobs.season_over_season_change, rp.SEASON_OVER_SEASON_CHANGE_SQL),
    (jobs.rookie_class_summary, rp.ROOKIE_CLASS_SQL),
    (jobs.hall_of_fame_comparison, rp.HALL_OF_FAME_SQL),
    (jobs.player_rank_in_season, rp.PLAYER_RANK_SQL),
    (jobs.player_team_history, rp.PLAYER_TEAM_HISTORY_SQL),
    (jobs.three_point_trend, rp.THREE_POINT_TREND_SQL),
    (jobs.position_mix_by_season, rp.POSITION_MIX_SQL),
    (jobs.games_rollup_by_league_season, rp.GAMES_ROLLUP_SQL),
    (jobs.team_roster_sizes, rp.TEAM_ROSTER_SIZES_SQL),
    (jobs.team_over_under_performance, rp.TEAM_OVER_UNDER_SQL),
    (jobs.team_win_share_consistency, rp.TEAM_WIN_SHARE_SQL),
    (jobs.franchise_code_history, rp.FRANCHISE_CODE_HISTORY_SQL),
    (jobs.eligible_stints_by_season, rp.ELIGIBLE_STINTS_SQL),
    (jobs.quarantine_unmatched_stints, qc.QUARANTINE_SQL),
    (jobs.duplicate_stint_report, qc.DUPLICATE_STINTS_SQL),
    (jobs.team_id_collisions, qc.TEAM_ID_COLLISIONS_SQL),
    (jobs.code_season_conflicts, qc.CODE_SEASON_CONFLICTS_SQL),
    (jobs.traded_totals_check, qc.TRADED_TOTALS_SQL),
    (jobs.orphan_award_rows, qc.ORPHAN_AWARD_ROWS_SQL),
    (jobs.position_share_check, qc.POSITION_SHARE_CHECK_SQL),
    (jobs.team_record_check, qc.TEAM_RECORD_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf_small, duck_small, job, sql):
    assert_same_rows(job(spark, sf_small), duck_small, sql)


def test_quantiles_lie_within_rank_tolerance(spark, odd_dir, duck_odd):
    got = {r["season"]: r for r in jobs.approx_stat_quantiles(spark, odd_dir).collect()}
    data = duck_odd.execute(rp.QUANTILE_INPUT_SQL).fetchall()
    by_season = {}
    for season, per, ws in data:
        by_season.setdefault(season, ([], []))
        if per is not None:
            by_season[season][0].append(per)
        if ws is not None:
            by_season[season][1].append(ws)
    assert set(got) == set(by_season)
    for season, (pers, wss) in by_season.items():
        row = got[season]
        assert row["n"] == len(pers)
        for values, prefix in ((pers, "per"), (wss, "ws")):
            values = sorted(values)
            m = len(values)
            for q, name in ((0.5, "p50"), (0.9, "p90")):
                v = row[f"{prefix}_{name}"]
                if m == 0:
                    assert v is None
                    continue
                if m <= 100:
                    assert v == values[math.ceil(q * m) - 1]
                else:
                    ranks = [i + 1 for i, x in enumerate(values) if x == v]
                    assert ranks and min(abs(r - q * m) for r in ranks) <= 0.01 * m + 1


def test_distinct_estimates_are_exact_for_small_groups(spark, odd_dir, duck_odd):
    exact = {(s, lg): (n, rows) for s, lg, n, rows in duck_odd.execute(
        "SELECT season, lg, count(DISTINCT player_id), count(*) FROM player_per_game GROUP BY ALL").fetchall()}
    got = jobs.approx_distinct_players_per_season(spark, odd_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        n, rows = exact[(r["season"], r["lg"])]
        assert r["exact_rows"] == rows
        if n <= 100:
            assert r["players_estimate"] == n
        else:
            assert abs(r["players_estimate"] - n) <= 0.05 * n


def test_sample_is_reproducible_and_stratified(spark, sf_small, duck_small):
    a = jobs.stratified_sample_by_season(spark, sf_small)
    b = jobs.stratified_sample_by_season(spark, sf_small)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    kept = {}
    for r in a.collect():
        kept[r["season"]] = kept.get(r["season"], 0) + 1
    for season, n in duck_small.execute("SELECT season, count(*) FROM player_per_game GROUP BY 1").fetchall():
        k = kept.get(season, 0)
        assert abs(k - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
        if n >= 50:
            assert k >= 1


def test_sample_draws_repeated_rows_independently(spark, tmp_path):
    # One made-up row a thousand times: about a tenth of the copies stay.
    row = spark.range(1000).selectExpr("1L AS seas_id", "2000 AS season", "7L AS player_id", "'BOS' AS tm", "5L AS g")
    row.write.parquet(str(tmp_path / "rows"))
    kept = rp.stratified_sample_by_season(spark.read.parquet(str(tmp_path / "rows"))).count()
    assert 61 <= kept <= 139


def test_rows_of_a_stint_are_shuffled_once(spark):
    # Made-up rows: stint 1 appears in two leagues and twice in one of them.
    rows = spark.createDataFrame(
        [(1, "A", 2000, "X", 5), (1, "A", 2000, "X", 7), (1, None, 2000, "Y", 9), (2, "A", 2001, "X", None), (3, "A", 2001, "TOT", 4)],
        "seas_id long, lg string, season int, tm string, g long")
    found = rp.games_rollup_by_league_season(rows)
    assert {tuple(row) for row in found.collect()} == {
        (2, "A", 2000, 1, 7), (2, None, 2000, 1, 9), (2, "A", 2001, 1, 0),
        (1, "A", None, 2, 7), (1, None, None, 1, 9), (0, None, None, 2, 9)}
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "count(distinct" not in plan and "RepartitionByExpression" in found._jdf.queryExecution().optimizedPlan().toString()
