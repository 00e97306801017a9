from hoopstack.plans import releases
from hoopstack.plans.releases import release_changes

SCHEMA = "seas_id long, tm string, g long, pts double"


def _found(old, new):
    return {r.seas_id: (r.change, r.changed_columns) for r in release_changes(old, new).collect()}


def test_changes_between_made_up_releases(spark):
    same = [(1, "A", 5, 1.5), (2, "B", None, 2.5), (9, None, None, None)]
    old = spark.createDataFrame(same + [
        (3, "C", 5, 1.0), (4, "D", None, 1.0), (5, "E", 1, 0.0), (6, "F", 1, 1.0), (6, "G", 2, 1.0), (None, "N", 1, 1.0)], SCHEMA)
    new = spark.createDataFrame(same + same + [
        (3, "c", 5, 2.0), (4, "D", 0, 1.0), (5, "E", 1, -0.0), (6, "F", 2, 1.0), (6, "G", 1, 1.0), (7, "H", 1, 1.0)], SCHEMA)
    # Stint 6 swaps values between its rows: every column keeps its set of values.
    expected = {3: ("corrected", ["tm", "pts"]), 4: ("corrected", ["g"]), 7: ("added", [])}
    assert _found(old, new) == expected
    assert _found(new, old) == expected | {7: ("gone", [])}
    assert _found(old, old) == {} == _found(new.limit(0), old.limit(0))
    assert _found(old.limit(0), old) == dict.fromkeys((1, 2, 3, 4, 5, 6, 9), ("added", []))


def test_unchanged_rows_are_compared_by_digest(spark, monkeypatch):
    compared = []
    monkeypatch.setattr(releases, "materialize", lambda keys: compared.append(keys) or keys)
    rows = spark.createDataFrame([(1, "A", 5, 1.5)], SCHEMA)
    assert _found(rows, rows) == {}
    grouped = [line for line in compared[0]._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Aggregate [" in line]
    assert grouped and not any("pts" in line or "tm#" in line for line in grouped)


def test_only_rows_of_changed_keys_become_text(spark):
    old = spark.createDataFrame([(1, "A", 5, 1.5), (2, "B", 1, 1.5)], SCHEMA)
    new = spark.createDataFrame([(1, "A", 5, 1.5), (2, "B", 2, 1.5)], SCHEMA)
    plan = release_changes(old, new)._jdf.queryExecution().optimizedPlan().toString()
    texts = [line for line in plan.split("\n") if "as string)" in line]
    assert texts and all("Generate posexplode" in line for line in texts)


def test_moved_nulls_and_changed_types(spark):
    schema = "seas_id long, a long, b long, c double, d string"
    old = spark.createDataFrame([
        (1, None, 5, 1.0, "x"), (2, 1, 1, None, ""), (3, 0, None, float("nan"), None), (4, 7, 8, 0.0, "y"), (4, 8, 7, 1.0, "y")], schema)
    new = spark.createDataFrame([
        (1, 5, None, 1.0, "x"), (2, 1, 1, None, None), (3, None, 0, float("nan"), None), (4, 8, 7, 1.0, "y"), (4, 7, 8, -0.0, "y")], schema)
    expected = {1: ("corrected", ["a", "b"]), 2: ("corrected", ["d"]), 3: ("corrected", ["a", "b"])}
    assert _found(old, new) == _found(new, old) == expected
    # An int reads as the same text as a long, a double does not.
    assert _found(old, old.withColumn("a", old.a.cast("int"))) == {}
    assert _found(old, old.withColumn("a", old.a.cast("double"))) == {key: ("corrected", ["a"]) for key in (2, 3, 4)}
