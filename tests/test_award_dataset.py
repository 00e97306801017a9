from hoopstack import jobs
from hoopstack.plans import award_dataset as ad
from tests.compare import assert_same_rows


def test_award_dataset_matches_sql_on_odd_rows(spark, odd_dir, duck_odd):
    assert_same_rows(jobs.build_award_dataset(spark, odd_dir), duck_odd, ad.AWARD_DATASET_SQL)


def test_award_dataset_matches_sql(spark, sf_small, duck_small):
    assert_same_rows(jobs.build_award_dataset(spark, sf_small), duck_small, ad.AWARD_DATASET_SQL)


def test_target_only_matches_sql(spark, odd_dir, duck_odd):
    assert_same_rows(jobs.award_dataset_target_only(spark, odd_dir), duck_odd,
                     ad.AWARD_DATASET_TARGET_ONLY_SQL)


def test_dataset_has_38_columns_in_order(spark, sf_tiny):
    df = jobs.build_award_dataset(spark, sf_tiny)
    assert df.columns == ad.DATASET_COLUMNS and len(df.columns) == 38
    types = dict(df.dtypes)
    assert types["PlayerId"] == "bigint" and types["Share"] == "float"
    assert types["TeamGamesPlayed"] == "smallint" and types["WinPercentage"] == "double"
