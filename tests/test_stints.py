from pyspark.sql import functions as F

from hoopstack.operators.stints import collapse_copies, whole_season_rows


def test_whole_season_rows(spark):
    rows = [
        # player 1: traded, one TOT row repeated as a copy -> the TOT row
        (10, 1, 2000, "TOT", 70), (10, 1, 2000, "TOT", 70), (11, 1, 2000, "AAA", 30), (12, 1, 2000, "BBB", 40),
        # player 2: one team row, with a corrected copy -> largest g
        (20, 2, 2000, "AAA", 50), (20, 2, 2000, "AAA", 55),
        # player 3: two team rows with different ids and no TOT row -> none
        (30, 3, 2000, "AAA", 10), (31, 3, 2000, "BBB", 12),
        # player 4: two TOT rows with different ids -> none, even with one team row
        (40, 4, 2000, "TOT", 10), (41, 4, 2000, "TOT", 11), (42, 4, 2000, "AAA", 5),
        # player 5: a shared stint id with player 6 in the same season
        (50, 5, 2001, "CCC", 60), (50, 6, 2001, "DDD", 20),
    ]
    df = spark.createDataFrame(rows, "seas_id bigint, player_id bigint, season int, tm string, g bigint")
    stints = collapse_copies(df, {"g": F.max("g")})
    got = sorted(tuple(r) for r in whole_season_rows(stints, ["g"]).collect())
    assert got == [(1, 2000, 10, "TOT", 70), (2, 2000, 20, "AAA", 55),
                   (5, 2001, 50, "CCC", 60), (6, 2001, 50, "DDD", 20)]
