"""How the model features of a season to be scored differ from those learned from.

A feature whose source changed, or is missing, shows here before its scores mislead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopstack.plans import model as md


def feature_drift(dataset: DataFrame, holdout: int = md.HOLDOUT_SEASON,
                  features: tuple[str, ...] = md.FEATURES) -> DataFrame:
    """Missing shares, means and the largest distance between the distributions of each feature.

    ``gap`` is the largest difference between the shares of training and held-out
    values at or below any number (the two-sample Kolmogorov-Smirnov distance).
    NULL and NaN are missing: they count in the missing shares alone. A share of
    no rows, a mean of no values and a gap without values on both sides are NULL.

    Rows are first counted by value. The counts are then dealt to tasks by value
    range, so no task has to hold all values of a feature to add them up in order.
    """
    spark = dataset.sparkSession
    values = F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("value"))
                       for name in features])
    rows = md.holdout_split(dataset, holdout).select("split", F.explode(values).alias("_v")).select("split", "_v.*")
    splits = (md.TRAIN, md.TEST)
    counted = rows.groupBy("feature", F.nanvl("value", F.lit(None)).alias("value")).agg(
        *[F.count_if(F.col("split") == name).alias(name) for name in splits])
    # Written once: the ranges come from a sample, and a lost task must not draw others.
    ranged = md.materialize(counted.repartitionByRange("feature", "value")
                            .withColumn("range", F.spark_partition_id()))

    known = F.col("value").isNotNull()
    totals = ranged.groupBy("feature").agg(*[
        aggregate for name in splits for aggregate in (
            F.try_divide(F.sum(F.when(~known, F.col(name)).otherwise(0)), F.sum(name)).alias(f"{name}_missing"),
            F.try_divide(F.sum(F.col("value") * F.col(name)), F.sum(F.when(known, F.col(name)))).alias(f"{name}_mean"),
            F.sum(F.when(known, F.col(name))).alias(f"{name}_values"))])

    present = ranged.where(known)
    earlier = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = present.groupBy("feature", "range").agg(*[F.sum(name).alias(name) for name in splits]).select(
        "feature", "range", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_before") for name in splits])
    inside = Window.partitionBy("feature", "range").orderBy("value")
    running = present.select("feature", "range", *[F.sum(name).over(inside).alias(name) for name in splits])
    at_most = running.join(before, ["feature", "range"]).join(F.broadcast(totals), "feature")
    train, test = (F.try_divide(F.col(name) + F.col(f"{name}_before"), f"{name}_values") for name in splits)
    gaps = at_most.groupBy("feature").agg(F.max(F.abs(train - test)).alias("gap"))

    names = spark.createDataFrame([(name,) for name in features], "feature string")
    return names.join(F.broadcast(totals), "feature", "left").join(F.broadcast(gaps), "feature", "left").select(
        "feature", "train_missing", "test_missing", "train_mean", "test_mean", "gap")


# --------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect over the raw tables), used by the tests.


def _feature_drift_sql(holdout: int = md.HOLDOUT_SEASON) -> str:
    from hoopstack.plans.award_dataset import AWARD_DATASET_SQL

    each = " UNION ALL ".join(
        f"SELECT '{name}' AS feature, Season = {holdout} AS held, CAST({name} AS DOUBLE) AS v "
        "FROM dataset WHERE Season IS NOT NULL" for name in md.FEATURES)
    return f"""
WITH dataset AS ({AWARD_DATASET_SQL}),
entries AS (SELECT feature, held, CASE WHEN NOT isnan(v) THEN v END AS v FROM ({each})),
running AS (
    SELECT feature,
           count(v) FILTER (NOT held) OVER upto / count(v) FILTER (NOT held) OVER whole AS train_part,
           count(v) FILTER (held) OVER upto / count(v) FILTER (held) OVER whole AS test_part
    FROM entries WHERE v IS NOT NULL
    WINDOW upto AS (PARTITION BY feature ORDER BY v), whole AS (PARTITION BY feature)
)
SELECT feature,
       avg(CAST(v IS NULL AS INT)) FILTER (NOT held) AS train_missing,
       avg(CAST(v IS NULL AS INT)) FILTER (held) AS test_missing,
       avg(v) FILTER (NOT held) AS train_mean, avg(v) FILTER (held) AS test_mean,
       (SELECT max(abs(train_part - test_part)) FROM running WHERE running.feature = entries.feature) AS gap
FROM entries GROUP BY feature
"""


FEATURE_DRIFT_SQL = _feature_drift_sql()
