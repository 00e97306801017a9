from hoopstack.functions import lenient_short, normalize_award, parse_decimal, rounded_ratio, sum_of_counts
from hoopstack.operators.cleaning import cast_strings_to_float, exclude_summary_rows, sentinel_to_null
from hoopstack.plans.model import coerce_for_learning


def test_rounded_ratio_is_half_up_and_null_safe(spark):
    df = spark.createDataFrame([(23, 40), (1, 0), (None, 5), (1, 3), (-23, 40)], "a int, b int")
    got = [r[0] for r in df.select(rounded_ratio("a", "b")).collect()]
    assert got == [0.58, None, None, 0.33, -0.58]


def test_lenient_short_and_sum(spark):
    df = spark.createDataFrame([("41",), ("NA",), ("40000",), ("12.7",), (None,)], "t string")
    assert [r[0] for r in df.select(lenient_short("t")).collect()] == [41, None, None, 12, None]
    nums = spark.createDataFrame([(20000, 20000), (3, 4)], "a smallint, b smallint")
    assert [r[0] for r in nums.select(sum_of_counts("a", "b")).collect()] == [None, 7]


def test_parse_decimal_accepts_plain_numbers_only(spark):
    df = spark.createDataFrame([("1.5",), ("-2",), ("1e3",), (" 1",), ("NA",), ("NaN",), ("1.",)], "t string")
    assert [r[0] for r in df.select(parse_decimal("t")).collect()] == [1.5, -2.0, 1000.0, None, None, None, None]


def test_award_names_normalize(spark):
    df = spark.createDataFrame([("NBA MVP ",), ("nba mvp",), (" Dpoy",)], "a string")
    assert [r[0] for r in df.select(normalize_award("a")).collect()] == ["nba mvp", "nba mvp", "dpoy"]


def test_sentinel_and_float_casts_are_idempotent(spark):
    df = spark.createDataFrame([("NA", "1.5", 7, "x"), ("2", "NA", 8, "NA")], "a string, b string, c int, Award string")
    once = cast_strings_to_float(sentinel_to_null(df))
    assert once.dtypes == [("a", "float"), ("b", "float"), ("c", "int"), ("Award", "string")]
    assert [tuple(r) for r in once.collect()] == [(None, 1.5, 7, "x"), (2.0, None, 8, None)]
    twice = cast_strings_to_float(sentinel_to_null(once))
    assert [tuple(r) for r in twice.collect()] == [tuple(r) for r in once.collect()]


def test_summary_rows_and_nulls_are_excluded(spark):
    df = spark.createDataFrame([("TOT",), ("AAA",), (None,)], "tm string")
    assert [r[0] for r in exclude_summary_rows(df, "tm", "TOT").collect()] == ["AAA"]


def test_coerce_for_learning_keeps_keys_strings_and_booleans(spark):
    df = spark.createDataFrame([(2**40, 2022, "T", True, 3, 1.5)],
                               "PlayerId bigint, Season int, TeamId string, WonAward boolean, g smallint, x double")
    out = coerce_for_learning(df)
    assert out.dtypes == [("PlayerId", "bigint"), ("Season", "int"), ("TeamId", "string"),
                          ("WonAward", "boolean"), ("g", "float"), ("x", "float")]
    assert out.first()["PlayerId"] == 2**40
