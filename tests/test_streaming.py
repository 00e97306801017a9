import os
import shutil

import pytest
from pyspark.sql import functions as F

from hoopstack import jobs
from hoopstack.plans import warehouse as wh
from hoopstack.sources import catalog
from hoopstack.sources.catalog import fresh_database
from hoopstack.sources.raw import PLAYER_PER_GAME, PLAYER_PER_GAME_SCHEMA, RawTables
from hoopstack.streaming import jobs as sj
from tests.compare import same_rows


def _split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` parquet files, each its own arrival."""
    chunks = df.randomSplit([1.0] * parts, seed=3)
    for i, chunk in enumerate(chunks):
        tmp = f"{folder}/_part{i}"
        chunk.coalesce(1).write.parquet(tmp)
        for f in os.listdir(tmp):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(tmp, f), os.path.join(folder, f"batch{i}.parquet"))
    return [os.path.join(folder, f"batch{i}.parquet") for i in range(parts)]


def test_stint_stream_matches_batch_and_survives_restart(spark, sf_tiny, tmp_path):
    raw = RawTables(spark, sf_tiny)
    landing = tmp_path / "landing"
    landing.mkdir()
    staging = tmp_path / "staging"
    staging.mkdir()
    files = _split_into_files(spark, raw.player_per_game, str(staging), 3)
    lookup = wh.build_team_tables(raw.team_summaries, raw.team_abbrevs).lookup
    paths = sj.StreamPaths(output=str(tmp_path / "out"), checkpoint=str(tmp_path / "ck"))
    pattern = str(landing / "*.parquet")

    def run():
        stream = sj.read_stream(spark, pattern, PLAYER_PER_GAME_SCHEMA)
        return sj.append_to_table(sj.stint_stats_stream(stream, lookup), "stint_stream_test", paths)

    shutil.copy(files[0], landing)
    run()
    for f in files[1:]:
        shutil.copy(f, landing)
    out = run()
    run()
    ok, why = same_rows(out.collect(), jobs.build_player_season_stats(spark, sf_tiny).collect())
    assert ok, why


def test_running_counts_include_late_rows(spark, sf_tiny, tmp_path):
    paths = sj.StreamPaths(output=str(tmp_path / "out"), checkpoint=str(tmp_path / "ck"))
    stream = sj.read_stream(spark, f"{sf_tiny}/{PLAYER_PER_GAME}.parquet*", PLAYER_PER_GAME_SCHEMA)
    got = sj.running_season_counts(stream, paths)
    want = RawTables(spark, sf_tiny).player_per_game.groupBy("season").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.coalesce("g", F.lit(0))).alias("games"))
    ok, why = same_rows(got.collect(), want.collect())
    assert ok, why


def _arrivals(spark, *batches):
    rows = [(*row, number) for number, batch in enumerate(batches) for row in batch]
    return spark.createDataFrame(rows, "seas_id bigint, v string, _arrival bigint")


def test_merge_keeps_one_row_per_key(spark):
    table = f"{fresh_database(spark)}.merged"
    first, second = [(1, "a"), (2, "b"), (2, "b2")], [(2, "a"), (3, "d")]
    sj.merge_arrivals(_arrivals(spark, first), table)
    sj.merge_arrivals(_arrivals(spark, first, second), table)
    sj.merge_arrivals(_arrivals(spark, first, second), table)
    got = sorted(tuple(r) for r in spark.table(table).select("seas_id", "v").collect())
    assert got == [(1, "a"), (2, "a"), (3, "d")]


@pytest.mark.parametrize("stopped_at", ["overwrite_table", "last step"])
def test_a_stopped_merge_loses_no_row(spark, monkeypatch, stopped_at):
    table = f"{fresh_database(spark)}.merged"
    first, second = [(1, "a"), (2, "b")], [(2, "c"), (3, "d")]
    sj.merge_arrivals(_arrivals(spark, first), table)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        if stopped_at == "overwrite_table":
            patch.setattr(sj, "overwrite_table", stop)
        else:
            patch.setattr(catalog, "_point_at", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            sj.merge_arrivals(_arrivals(spark, first, second), table)
    assert sorted(r.v for r in spark.table(table).collect()) == ["a", "b"]
    sj.merge_arrivals(_arrivals(spark, first, second), table)
    assert sorted((r.seas_id, r.v) for r in spark.table(table).collect()) == [(1, "a"), (2, "c"), (3, "d")]


def test_people_stream_routes_malformed_records(spark, tmp_path):
    folder = tmp_path / "people"
    # Made-up records: two valid, one malformed.
    spark.createDataFrame([(1, '{"name":"A","age":3}'), (2, '{"name":"B", "age": }'), (3, '{"name":"C"}')],
                          "record_id bigint, payload string").coalesce(1).write.parquet(str(folder))
    paths = sj.StreamPaths(output=str(tmp_path / "out"), checkpoint=str(tmp_path / "ck"))
    stream = sj.read_stream(spark, str(folder), "record_id bigint, payload string")
    records, quarantine = sj.people_records_stream(stream, paths)
    assert sorted(tuple(r) for r in records.collect()) == [(1, "A", 3), (3, "C", None)]
    assert [r.record_id for r in quarantine.collect()] == [2]


def test_running_counts_keep_state_across_a_restart(spark, sf_tiny, tmp_path):
    raw = RawTables(spark, sf_tiny)
    landing = tmp_path / "landing"
    landing.mkdir()
    staging = tmp_path / "staging"
    staging.mkdir()
    files = _split_into_files(spark, raw.player_per_game, str(staging), 2)
    paths = sj.StreamPaths(output=str(tmp_path / "out"), checkpoint=str(tmp_path / "ck"))
    pattern = str(landing / "*.parquet")
    shutil.copy(files[0], landing)
    sj.running_season_counts(sj.read_stream(spark, pattern, PLAYER_PER_GAME_SCHEMA), paths)
    shutil.copy(files[1], landing)
    got = sj.running_season_counts(sj.read_stream(spark, pattern, PLAYER_PER_GAME_SCHEMA), paths)
    want = raw.player_per_game.groupBy("season").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.coalesce("g", F.lit(0))).alias("games"))
    ok, why = same_rows(got.collect(), want.collect())
    assert ok, why


def test_upsert_stream_keeps_one_row_per_key_across_a_restart(spark, sf_tiny, tmp_path):
    raw = RawTables(spark, sf_tiny)
    landing = tmp_path / "landing"
    landing.mkdir()
    staging = tmp_path / "staging"
    staging.mkdir()
    files = _split_into_files(spark, raw.player_per_game, str(staging), 3)
    paths = sj.StreamPaths(output=str(tmp_path / "out"), checkpoint=str(tmp_path / "ck"))
    pattern = str(landing / "*.parquet")
    shutil.copy(files[0], landing)
    table = f"{fresh_database(spark)}.current_stints"
    sj.upsert_stream(sj.read_stream(spark, pattern, PLAYER_PER_GAME_SCHEMA), table, paths)
    for f in files[1:]:
        shutil.copy(f, landing)
    store = sj.upsert_stream(sj.read_stream(spark, pattern, PLAYER_PER_GAME_SCHEMA), table, paths)
    assert store.count() == store.select("seas_id").distinct().count()
    assert store.count() == raw.player_per_game.select("seas_id").distinct().count()
    assert sorted(store.columns) == sorted(raw.player_per_game.columns)
    stored = {r.seas_id: tuple(r) for r in store.select(*raw.player_per_game.columns).collect()}
    inputs = {}
    for r in raw.player_per_game.collect():
        inputs.setdefault(r.seas_id, set()).add(tuple(r))
    assert all(stored[k] in inputs[k] for k in stored)
