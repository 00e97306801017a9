import re

import pytest

from hoopstack import jobs
from hoopstack.plans import audits, profiles
from hoopstack.plans import warehouse as wh
from hoopstack.sources import catalog
from tests.compare import assert_same_rows

CASES = [
    (jobs.player_season_profile, profiles.PLAYER_SEASON_PROFILE_SQL),
    (jobs.award_dataset_accounts, audits.STINT_ACCOUNTS_SQL),
    (jobs.warehouse_integrity_report, audits.INTEGRITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, sf_small, duck_small, odd_dir, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)
    assert_same_rows(job(spark, sf_small), duck_small, sql)


def test_integrity_of_damaged_tables(spark):
    db = catalog.fresh_database(spark)
    stint = "PlayerId long, Season int, TeamId string"
    tables = {
        wh.TEAMS: ([("A",), ("A",), (None,)], "TeamId string"),
        wh.TEAM_SEASON_STATS: ([("A", 2000), ("X", 2000), (None, 2000)], "TeamId string, Season int"),
        wh.PLAYERS: ([(1,), (2,), (2,)], "PlayerId long"),
        wh.PLAYER_SEASON_STATS: ([(1, 2000, "A"), (3, 2000, "A"), (1, None, "A")], stint),
        wh.ADVANCED_STATS: ([(1, 2000, "A")] * 3 + [(1, 2001, "A"), (1, None, "A"), (None, 2000, "Y")], stint),
        wh.PLAY_BY_PLAY_STATS: ([], stint),
        wh.AWARD_SHARE: ([(1, 2000, "A", "mvp"), (1, 2000, "A", "dpoy"), (1, 2000, "A", None)], f"{stint}, Award string"),
    }
    for name, (rows, schema) in tables.items():
        catalog.overwrite_table(spark.createDataFrame(rows, schema), f"{db}.{name}")
    found = {row.table_name: tuple(row[1:]) for row in audits.warehouse_integrity(spark, db).collect()}
    assert found == {
        # rows, with a NULL in the key, repeated | unknown team, player, stint
        wh.TEAMS: (3, 1, 1, 1, None, None),
        wh.TEAM_SEASON_STATS: (3, 1, 0, 2, None, None),
        wh.PLAYERS: (3, 0, 1, None, 0, None),
        wh.PLAYER_SEASON_STATS: (3, 1, 0, 0, 1, 1),
        wh.ADVANCED_STATS: (6, 2, 2, 1, 1, 3),
        wh.PLAY_BY_PLAY_STATS: (0, 0, 0, 0, 0, 0),
        wh.AWARD_SHARE: (3, 1, 0, 0, 0, 0),
    }


def test_keys_are_compared_in_tasks_of_bounded_size(spark, sf_small, monkeypatch, capsys):
    monkeypatch.setattr(audits, "TASK_ROWS", 5000)
    report = jobs.warehouse_integrity_report(spark, sf_small)
    report.explain()
    moved = [line for line in capsys.readouterr().out.splitlines() if " Exchange " in line]
    rows = sum(row.row_count for row in report.collect())
    # The keys move once, by player, to as many tasks as the rows need; by table, only sums move.
    assert sum(f"PlayerId, {-(-rows // 5000)})" in re.sub(r"#\d+L?", "", line) for line in moved) == 1
    assert not any("ENSURE_REQUIREMENTS" in line and "PlayerId" in line for line in moved)
