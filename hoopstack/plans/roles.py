"""Playing roles: k-means over position shares and usage.

Each team stint with play-by-play position shares and an advanced usage
rate becomes a point of six standardized features. MLlib's k-means groups
the points; each cluster is then named by the position that dominates its
average and whether its average usage is above the league-wide average.
Everything runs in Spark; only the ``k`` cluster summaries are small.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopstack.functions import parse_decimal
from hoopstack.operators.cleaning import MULTI_TEAM
from hoopstack.operators.joins import bounded_broadcast
from hoopstack.operators.stints import STINT_LABELS

# Position share columns and the role word each one stands for.
POSITIONS = (
    ("pg", "pg_percent", "point guard"),
    ("sg", "sg_percent", "shooting guard"),
    ("sf", "sf_percent", "small forward"),
    ("pf", "pf_percent", "power forward"),
    ("c", "c_percent", "center"),
)
ROLE_FEATURES = [p for p, _, _ in POSITIONS] + ["usage"]


def role_points(player_play_by_play: DataFrame, player_advanced: DataFrame) -> DataFrame:
    """One row per team stint with five position shares and the usage rate."""
    shares = (player_play_by_play.filter(F.col("tm") != F.lit(MULTI_TEAM))
              .groupBy(*STINT_LABELS)
              .agg(*[F.max(parse_decimal(raw)).alias(out) for out, raw, _ in POSITIONS]))
    usage = (player_advanced.filter(F.col("tm") != F.lit(MULTI_TEAM))
             .groupBy(*STINT_LABELS).agg(F.max(parse_decimal("usg_percent")).alias("usage")))
    return shares.join(usage, list(STINT_LABELS), "inner").dropna(subset=ROLE_FEATURES)


def player_roles(player_play_by_play: DataFrame, player_advanced: DataFrame,
                 k: int = 5, seed: int = 42) -> DataFrame:
    """Each stint labelled with its cluster (``role_id``) and the cluster's role name."""
    points = role_points(player_play_by_play, player_advanced)
    assembled = VectorAssembler(inputCols=ROLE_FEATURES, outputCol="_raw").transform(points)
    scaler = StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="_scaled", predictionCol="role_id").fit(scaled)
    labelled = model.transform(scaled).drop("_raw", "_scaled")
    centres = labelled.groupBy("role_id").agg(*[F.avg(c).alias(f"_{c}") for c in ROLE_FEATURES])
    overall = labelled.agg(F.avg("usage").alias("_all_usage"))
    top = F.greatest(*[F.col(f"_{p}") for p, _, _ in POSITIONS])
    position = F.coalesce(*[F.when(F.col(f"_{p}") == top, F.lit(word)) for p, _, word in POSITIONS])
    tier = F.when(F.col("_usage") >= F.col("_all_usage"), F.lit("high usage")).otherwise(F.lit("low usage"))
    names = (centres.join(bounded_broadcast(overall), how="left")
             .select("role_id", F.concat_ws(", ", position, tier).alias("role")))
    return (labelled.join(bounded_broadcast(names), "role_id")
            .select(*STINT_LABELS, "role_id", "role", *ROLE_FEATURES))
