import json
import threading

import pytest
from pyspark.sql.types import StructType

from hoopstack.plans import store
from hoopstack.sources import files


def test_person_records_parse(spark):
    # Made-up person records covering every payload shape the parser accepts or rejects.
    rows = [
        (1, '{"name":"Ann","age":31}'),
        (2, '{"name":"Bo"}'),
        (3, '{"name":"Cy","age":null}'),
        (4, '{"name":"Di","age":"40"}'),
        (5, '  {\n  "name": "Ed\\u00e9",\n  "age": 22\n}  '),
        (6, '{"age":50,"name":"Fa","team":"X"}'),
        (7, '{"name": "Gu", "age": }'),
        (8, '[{"name":"Ha"}]'),
        (9, '{"name":"Io","age":12.5}'),
        (10, '{"name":7,"age":3}'),
        (11, '{"name":"Jo"} trailing'),
        (12, '"just text"'),
        (12, '"just text"'),
        (13, '{"Name":"Ko","AGE":3}'),
        (14, '{"name":"Lu"}{"name":"Mo"}'),
        (15, '{"b":{"x":[1,2]},"name":"N{o}:,","age":4}'),
        (16, '{"name":"Pa\\"}"}'),
    ]
    df = spark.createDataFrame(rows, "record_id bigint, payload string")
    got = sorted(tuple(r) for r in files.parse_person_records(df).collect())
    assert got == sorted([
        (1, "Ann", 31, False), (2, "Bo", None, False), (3, "Cy", None, False), (4, "Di", None, False),
        (5, "Edé", 22, False), (6, "Fa", 50, False), (7, None, None, True), (8, None, None, True),
        (9, "Io", None, False), (10, None, 3, False), (11, None, None, True), (12, None, None, True),
        (12, None, None, True), (13, None, None, False), (14, None, None, True),
        (15, "N{o}:,", 4, False), (16, 'Pa"}', None, False),
    ])


def test_json_file_layouts(spark, tmp_path):
    # Made-up records: one object per line, and the same as a multi-line array.
    people = [{"name": "Ann", "age": 31}, {"name": "Bo"}, {"name": "Cy", "age": 19}]
    lines = tmp_path / "lines.json"
    lines.write_text("\n".join(json.dumps(p) for p in people))
    array = tmp_path / "array.json"
    array.write_text(json.dumps(people, indent=2))
    by_line = files.read_json_records(spark, str(lines))
    assert sorted(by_line.columns) == ["age", "name"]
    assert sorted((r.name, r.age) for r in by_line.collect()) == [("Ann", 31), ("Bo", None), ("Cy", 19)]
    multi = files.read_json_records(spark, str(array), multi_line=True)
    assert sorted((r.name, r.age) for r in multi.collect()) == [("Ann", 31), ("Bo", None), ("Cy", 19)]
    single = files.read_json_records(spark, str(array))
    assert "_corrupt_record" in single.columns


def test_csv_round_trip_and_inference(spark, tmp_path):
    # Made-up rows with a comma, a quote, trailing blanks, NULLs and an 'NA' text.
    df = spark.createDataFrame(
        [(1, 3000000000, "Smith, Jr.", 'say "hi"', 1.5, True, "NA", None),
         (2, 5, "Ann  ", "x", 2.0, False, "3", None)],
        "a int, b bigint, name string, quote string, d double, flag boolean, s string, empty string")
    path = str(tmp_path / "Team Summaries.csv")
    files.write_csv(df.coalesce(1), path)
    back = files.read_csv_inferred(spark, path)
    assert back.dtypes == [("a", "int"), ("b", "bigint"), ("name", "string"), ("quote", "string"),
                           ("d", "double"), ("flag", "boolean"), ("s", "string"), ("empty", "string")]
    assert sorted(tuple(r)[:4] for r in back.collect()) == [
        (1, 3000000000, "Smith, Jr.", 'say "hi"'), (2, 5, "Ann  ", "x")]
    types = files.inferred_column_types(spark, {"t": path}).collect()
    assert [(r.column_name, r.position, r.inferred_type) for r in types][:2] == [("a", 1, "int"), ("b", 2, "bigint")]


def test_person_with_very_long_strings_and_repeated_fields(spark):
    # Made-up records: one with a huge name, one that names its age twice.
    long_name = "x" * 100_000
    rows = [(1, json.dumps({"name": long_name, "age": 3})), (2, '{"name": "A", "age": 1, "age": 2}')]
    df = files.parse_person_records(spark.createDataFrame(rows, "record_id long, payload string"))
    got = {row["record_id"]: (row["name"], row["age"], row["corrupt"]) for row in df.collect()}
    assert got == {1: (long_name, 3, False), 2: (None, None, True)}


def test_checked_ingest_keeps_good_records_and_the_text_of_others(spark, tmp_path):
    good = ['1,"a, ""b""\nsecond line",2.5,true', "2,,,", '3," x ",-1e3,false', "3,y,0,false"]
    bad = {"x4,a,1.0,true": "type", "5,a,1.0": "short", '6,"a,\nb",1.0,true,more': "long", "7,a,one,true": "type",
           '8,"q, ""r""",1.0,maybe': "type"}
    path = tmp_path / "file.csv"
    lines = [line for pair in zip(bad, good + good[:1]) for line in pair]  # one good record comes twice
    path.write_text("\n".join(["id,name,size,flag", *lines]) + "\n")
    schema = StructType.fromDDL("id int, name string, size double, flag boolean")
    found = files.ingest_csv_checked(spark, str(path), schema, str(tmp_path / "stored"))
    first = (1, 'a, "b"\nsecond line', 2.5, True)
    assert found.good.schema == schema
    assert sorted(map(tuple, found.good.collect()), key=str) == sorted(
        [first, first, (2, None, None, None), (3, " x ", -1000.0, False), (3, "y", 0.0, False)], key=str)
    assert {row.record: row.reason for row in found.rejects.collect()} == bad


def test_records_are_counted_while_they_are_stored(spark, tmp_path):
    texts = {"some": "a,b\n1,x\n1,x\n2\n3,y,z\nq,w\n", "header": "a,b\n", "empty": ""}
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    schema = StructType.fromDDL("a int, b string")
    found = store.ingest_raw_files(spark, {name: str(tmp_path / name) for name in texts}, dict.fromkeys(texts, schema))
    assert "FileScan" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(row.table_name, row.outcome): row.records for row in found.collect()} == {
        ("some", "good"): 2, **{("some", outcome): 1 for outcome in ("short", "long", "type")},
        **{(name, outcome): 0 for name in ("header", "empty") for outcome in files.OUTCOMES}}


def test_tables_are_loaded_side_by_side(spark, tmp_path, monkeypatch):
    paths = {name: str(tmp_path / name) for name in ("one", "two")}
    for path in paths.values():
        files.write_csv(spark.range(3), path)
    both = threading.Barrier(2, timeout=60)  # fails unless two tables are read at a time
    read = files.read_csv_inferred

    def read_with_the_other(spark, path):
        both.wait()
        return read(spark, path)

    monkeypatch.setattr(files, "read_csv_inferred", read_with_the_other)
    found = [tuple(row) for row in files.inferred_column_types(spark, paths).collect()]
    assert found == [("one", "id", 1, "int"), ("two", "id", 1, "int")]


def test_a_failed_job_is_an_error():
    with pytest.raises(ZeroDivisionError):
        files.side_by_side(lambda a, b: a / b, (1, 2), (1, 0))
