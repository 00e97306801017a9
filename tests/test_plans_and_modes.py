import csv
import glob
import re

import pytest

from hoopstack import jobs
from hoopstack.plans import warehouse as wh
from hoopstack.sources import files
from hoopstack.sources.raw import RAW_TABLES, RawTables
from tests.compare import assert_same_rows

BAD_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

PLANNED = [jobs.build_teams, jobs.build_team_season_stats, jobs.build_players, jobs.build_award_shares,
           jobs.build_advanced_stats, jobs.build_play_by_play_stats, jobs.build_player_season_stats,
           jobs.build_award_dataset, jobs.award_dataset_target_only, jobs.top_vote_getters,
           jobs.season_league_averages, jobs.player_rank_in_season, jobs.duplicate_stint_report]


@pytest.mark.parametrize("job", PLANNED, ids=[j.__name__ for j in PLANNED])
def test_plan_has_no_python_or_cartesian_operators(spark, sf_tiny, job):
    plan = job(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    for op in BAD_OPERATORS:
        assert op not in plan, op


def test_award_dataset_scans_are_pruned_and_filtered(spark, sf_tiny):
    plan = jobs.build_award_dataset(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    per_game = [line for line in plan.splitlines() if "player_per_game" in line and "FileScan" in line]
    assert per_game
    assert "PushedFilters: [IsNotNull(tm)" in per_game[0] or "Not(EqualTo(tm,TOT))" in per_game[0]
    assert "birth_year" not in per_game[0]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_builders_match_sql_with_ansi_on_and_off(spark, odd_dir, duck_odd, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert_same_rows(jobs.build_team_season_stats(spark, odd_dir), duck_odd, wh.TEAM_SEASON_STATS_SQL)
        assert_same_rows(jobs.build_play_by_play_stats(spark, odd_dir), duck_odd, wh.PLAY_BY_PLAY_STATS_SQL)
        assert_same_rows(jobs.build_player_season_stats(spark, odd_dir), duck_odd, wh.PLAYER_SEASON_STATS_SQL)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


_INT = re.compile(r"^[+-]?[0-9]+$")
_DEC = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _rule_type(values):
    """The type a column's text implies: int, bigint, double, boolean or string."""
    present = [v for v in values if v != ""]
    if not present:
        return "string"
    if all(_INT.match(v) for v in present):
        return "int" if all(-2**31 <= int(v) < 2**31 for v in present) else "bigint"
    if all(_DEC.match(v) for v in present):
        return "double"
    if all(v.lower() in ("true", "false") for v in present):
        return "boolean"
    return "string"


def test_csv_inference_follows_the_text(spark, odd_dir, tmp_path):
    raw = RawTables(spark, odd_dir)
    paths = {}
    for name in RAW_TABLES:
        path = str(tmp_path / f"{name} file.csv")
        files.write_csv(raw[name].coalesce(1), path)
        paths[name] = path
    inferred = {(r.table_name, r.column_name): r.inferred_type
                for r in files.inferred_column_types(spark, paths).collect()}
    for name, path in paths.items():
        part = glob.glob(f"{path}/part-*.csv")[0]
        with open(part, newline="", encoding="utf-8") as fh:
            reader = csv.reader(fh)
            header = next(reader)
            columns = list(zip(*reader))
        for column, values in zip(header, columns):
            assert inferred[(name, column)] == _rule_type(values), (name, column)
