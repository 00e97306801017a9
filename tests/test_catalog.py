import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from hoopstack import jobs
from hoopstack.plans import store as st
from hoopstack.plans import warehouse as wh
from hoopstack.sources import catalog
from hoopstack.sources.raw import RawTables
from tests.compare import same_rows


def test_overwrite_replaces_rows_and_schema(spark):
    db = catalog.fresh_database(spark)
    name = f"{db}.t"
    catalog.overwrite_table(spark.createDataFrame([(1, "a")], "id int, v string"), name)
    catalog.overwrite_table(spark.createDataFrame([(2.5,)], "x double"), name)
    assert spark.table(name).columns == ["x"]
    assert [r[0] for r in spark.table(name).collect()] == [2.5]
    assert [r.table_name for r in catalog.list_tables(spark, db).collect()] == ["t"]


def test_failed_overwrite_leaves_table_unchanged(spark):
    db = catalog.fresh_database(spark)
    name = f"{db}.t"
    catalog.overwrite_table(spark.createDataFrame([(1,)], "id int"), name)
    bad = spark.createDataFrame([("x",)], "s string").select(F.col("s").cast("int").alias("id")) \
        .select(F.assert_true(F.lit(False)).alias("id"))
    with pytest.raises(Exception):
        catalog.overwrite_table(bad, name)
    assert [r[0] for r in spark.table(name).collect()] == [1]


class Stopped(BaseException):
    """Ends a write as a killed session would: nothing after it runs."""


@pytest.fixture
def stop_at(monkeypatch):
    """Makes the n-th statement that changes the catalog, and all later ones, fail."""
    sql = SparkSession.sql

    def arrange(step):
        left = [step]

        def watched(self, query, *args, **kwargs):
            if query.split()[0] in ("ALTER", "DROP", "CREATE"):
                left[0] -= 1
                if left[0] < 0:
                    raise Stopped
            return sql(self, query, *args, **kwargs)

        monkeypatch.setattr(SparkSession, "sql", watched)

    yield arrange
    monkeypatch.undo()


@pytest.mark.parametrize("change", ["rows", "columns", "partitions"])
def test_writes_stopped_at_any_step_leave_the_newest_complete_table(spark, stop_at, change):
    name = f"{catalog.fresh_database(spark)}.t"

    def write(number):
        rows = spark.range(5).select(F.lit(number).alias("v"), (F.col("id") % 2).alias("part"))
        if change == "columns":
            rows = rows.withColumn(f"only_{number}", F.lit(1))
        catalog.overwrite_table(rows, name, partition_by=["part"] if change == "partitions" else None)

    stop_at(99)
    write(0)
    newest = number = step = 0
    complete = False
    while not complete:
        for _ in range(2):  # twice in a row at the same step
            number += 1
            stop_at(step)
            try:
                write(number)
                complete = True
            except Stopped:
                pass
            stop_at(99)
            found = [row.v for row in catalog.read_table(spark, name).collect()]
            assert found in ([newest] * 5, [number] * 5), (step, found)
            assert change != "rows" or spark.catalog.tableExists(name)
            newest = found[0]
        step += 1
    assert newest == number
    assert step > 2


def test_versions_are_read_and_restored_by_number(spark, stop_at):
    name = f"{catalog.fresh_database(spark)}.t"
    for rows in (spark.range(3), spark.range(7), spark.range(0)):
        catalog.overwrite_table(rows, name)
    with pytest.raises(ValueError, match="no version 3"):
        catalog.restore_version(spark, name, 3)
    assert spark.table(name).count() == 0
    for step in (0, 1):  # stopped before the table points at the old rows
        stop_at(step)
        with pytest.raises(Stopped):
            catalog.restore_version(spark, name, 1)
        assert [v.number for v in catalog.table_versions(spark, name)] == [0, 1, 2]
        assert spark.table(name).count() == 0
    stop_at(99)
    catalog.restore_version(spark, name, 1)
    assert spark.table(name).count() == 7
    catalog.overwrite_table(spark.table(name).where("id < 5"), name)
    versions = catalog.table_versions(spark, name)
    assert [(v.number, v.restored_from, v.is_current) for v in versions] == [
        (0, None, False), (1, None, False), (2, None, False), (3, 1, False), (4, None, True)]
    assert [catalog.read_version(spark, name, n).count() for n in range(5)] == [3, 7, 0, 7, 5]
    with pytest.raises(ValueError, match="no version 9"):
        catalog.read_version(spark, name, 9)


def test_keep_schema_failure_leaves_rows_and_partitions(spark):
    name = f"{catalog.fresh_database(spark)}.t"
    rows = spark.range(4).withColumn("part", F.col("id") % 2)
    catalog.overwrite_table(rows, name, partition_by=["part"])
    with pytest.raises(Exception):
        catalog.overwrite_keep_schema(rows.withColumn("id", F.raise_error(F.lit("stopped")).cast("long")), name)
    assert spark.table(name).count() == 4
    # New rows may come from the table itself.
    catalog.overwrite_keep_schema(spark.table(name).filter("id > 0"), name)
    assert sorted(r.id for r in spark.table(name).collect()) == [1, 2, 3]
    assert [c.name for c in spark.catalog.listColumns(name) if c.isPartition] == ["part"]


def test_keep_schema_matches_by_name_and_keeps_types(spark):
    db = catalog.fresh_database(spark)
    name = f"{db}.players"
    catalog.overwrite_table(spark.createDataFrame([(1, "a", True)], "PlayerId bigint, PlayerName string, "
                                                  "MadeHallOfFame boolean"), name)
    new = spark.createDataFrame([(False, "b", 2)], "MadeHallOfFame boolean, PlayerName string, PlayerId int")
    out = catalog.overwrite_keep_schema(new, name)
    assert out.dtypes == [("PlayerId", "bigint"), ("PlayerName", "string"), ("MadeHallOfFame", "boolean")]
    assert [tuple(r) for r in out.collect()] == [(2, "b", False)]
    with pytest.raises(ValueError):
        catalog.overwrite_keep_schema(new.withColumnRenamed("PlayerName", "Name"), name)
    assert [tuple(r) for r in spark.table(name).collect()] == [(2, "b", False)]
    created = catalog.overwrite_keep_schema(new, f"{db}.fresh")
    assert created.count() == 1


def test_missing_table_error_names_it(spark):
    with pytest.raises(Exception, match="no_such_table"):
        catalog.read_table(spark, "no_such_table").collect()


def test_drop_tables_if_exists(spark):
    db = catalog.fresh_database(spark)
    catalog.overwrite_table(spark.range(3), f"{db}.a")
    catalog.drop_tables(spark, [f"{db}.a", f"{db}.never_made"])
    assert catalog.list_tables(spark, db).count() == 0


def test_warehouse_build_twice_gives_same_tables(spark, sf_tiny):
    raw = RawTables(spark, sf_tiny)
    db, counts = st.build_warehouse(raw)
    first = {r.table_name: r.row_count for r in counts.collect()}
    _, again = st.build_warehouse(raw, database=db)
    assert {r.table_name: r.row_count for r in again.collect()} == first
    assert sorted(first) == sorted(wh.WAREHOUSE_TABLES)
    assert first[wh.PLAYER_SEASON_STATS] == jobs.build_player_season_stats(spark, sf_tiny).count()
    listed = catalog.list_tables(spark, db).collect()
    assert sorted(r.table_name for r in listed) == sorted(wh.WAREHOUSE_TABLES)
    assert not any(r.is_temporary for r in listed)
    ok, why = same_rows(st.award_dataset_from_tables(spark, db).collect(),
                        jobs.build_award_dataset(spark, sf_tiny).collect())
    assert ok, why


def test_season_refresh_replaces_only_batch_seasons(spark, sf_tiny):
    raw = RawTables(spark, sf_tiny)
    team = wh.build_team_tables(raw.team_summaries, raw.team_abbrevs)
    per_game = raw.player_per_game
    table = f"{catalog.fresh_database(spark)}.stints"
    st.store_by_season(wh.build_player_season_stats(per_game.filter("season < 2020"), team.lookup), table)
    batch = wh.build_player_season_stats(per_game.filter("season >= 2015"), team.lookup)
    st.replace_seasons(batch, table)
    cols = jobs.build_player_season_stats(spark, sf_tiny).columns
    full = jobs.build_player_season_stats(spark, sf_tiny).collect()
    ok, why = same_rows(spark.table(table).select(*cols).collect(), full)
    assert ok, why
    st.replace_seasons(batch, table)
    ok, why = same_rows(spark.table(table).select(*cols).collect(), full)
    assert ok, why
