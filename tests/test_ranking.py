import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from hoopstack.operators.ranking import descending_ranks


def test_ranges_give_the_same_ranks_as_one_window(spark):
    rng = random.Random(5)
    # Made-up values: one large group with many ties, a small one, and NULLs.
    rows = [(1, float(rng.randint(0, 40))) for _ in range(3000)]
    rows += [(2, v) for v in (5.0, 5.0, 3.0, None, 1.0)]
    rows += [(3, None)]
    df = spark.createDataFrame(rows, "g int, v double").withColumn("id", F.monotonically_increasing_id())
    order = Window.partitionBy("g").orderBy(F.col("v").desc())
    want = (df.filter("v IS NOT NULL")
            .select("id", F.rank().over(order).alias("rank"), F.dense_rank().over(order).alias("dense_rank"))
            .unionByName(df.filter("v IS NULL").select("id", F.lit(None).cast("int").alias("rank"),
                                                      F.lit(None).cast("int").alias("dense_rank"))))
    got = descending_ranks(df, "g", "v", range_rows=100).select("id", "rank", "dense_rank")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_small_groups_use_one_window(spark):
    df = spark.createDataFrame([(1, 3.0), (1, 3.0), (1, 1.0), (2, None)], "g int, v double")
    got = sorted((r.g, r.v, r.rank, r.dense_rank) for r in descending_ranks(df, "g", "v").collect())
    assert got == [(1, 1.0, 3, 2), (1, 3.0, 1, 1), (1, 3.0, 1, 1), (2, None, None, None)]
