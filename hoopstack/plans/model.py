"""Award-share learning with MLlib: features, split, forest, scores, metrics.

The labelled award dataset goes straight into MLlib; nothing is collected
to the driver. Training and scoring are distributed (MLlib aggregates split
statistics across executors). Only model metadata — feature importances,
cluster centres, a handful of metric values — ever reaches the driver.

Settings of the forest are open; :class:`ForestSettings` holds defaults that
every job accepts as an argument.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from hoopstack.sources.files import read_csv_typed, write_csv
from hoopstack.sources.workspace import work_dir

# The eleven model features, in vector order.
FEATURES = (
    "ValueOverReplacementPlayer",
    "PlayerEfficiencyRating",
    "WinShares",
    "TrueShootingPercentage",
    "TotalReboundPercentage",
    "AssistPercentage",
    "StealPercentage",
    "BlockPercentage",
    "TurnoverPercentage",
    "OnCourtPlusMinusPer100Poss",
    "PointsGeneratedByAssitsPerGame",
)

# The season held out for testing.
HOLDOUT_SEASON = 2022

ROW_KEYS = ("PlayerId", "Season", "TeamId", "Award")
TRAIN = "train"
TEST = "test"


@dataclass(frozen=True)
class ForestSettings:
    """Random-forest regression settings (Breiman 2001, as in MLlib)."""

    num_trees: int = 30
    max_depth: int = 5
    min_instances_per_node: int = 5
    subsampling_rate: float = 1.0
    feature_subset_strategy: str = "onethird"
    seed: int = 42

    def estimator(self) -> RandomForestRegressor:
        return RandomForestRegressor(
            featuresCol="vector",
            labelCol="label",
            predictionCol="score",
            numTrees=self.num_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_instances_per_node,
            subsamplingRate=self.subsampling_rate,
            featureSubsetStrategy=self.feature_subset_strategy,
            seed=self.seed,
        )


# --------------------------------------------------------------------------
# Rows for learning


def feature_array():
    """The features as an array of doubles: each narrowed to float first,
    then widened; NULL and NaN become 0.0."""
    return F.array(*[
        F.coalesce(F.nanvl(F.col(name).cast("float"), F.lit(0.0)).cast("double"), F.lit(0.0))
        for name in FEATURES
    ])


def feature_vectors(dataset: DataFrame) -> DataFrame:
    """Keys, ``label`` (the share) and the ``features`` array of each dataset row."""
    return dataset.select(
        *ROW_KEYS,
        F.col("Share").cast("float").alias("label"),
        feature_array().alias("features"),
    )


def split_column(holdout: int = HOLDOUT_SEASON, past_only: bool = False):
    """'test' for the held-out season, 'train' for the others (earlier ones
    only with ``past_only``), NULL for rows in neither split."""
    season = F.col("Season")
    train = season < F.lit(holdout) if past_only else season != F.lit(holdout)
    return F.when(season == F.lit(holdout), F.lit(TEST)).when(train, F.lit(TRAIN))


def holdout_split(dataset: DataFrame, holdout: int = HOLDOUT_SEASON,
                  past_only: bool = False) -> DataFrame:
    """Dataset rows tagged with ``split``; rows in neither split are left out."""
    return (dataset.withColumn("split", split_column(holdout, past_only))
            .filter(F.col("split").isNotNull()))


def with_vector(rows: DataFrame) -> DataFrame:
    return rows.withColumn("vector", array_to_vector("features"))


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` to the session's shared checkpoint folder."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# --------------------------------------------------------------------------
# Fit, score, evaluate


def fit_forest(train_rows: DataFrame, settings: ForestSettings = ForestSettings(),
               holdout: int | None = None) -> RandomForestRegressionModel:
    """Fit the forest on rows with ``label`` and ``features``.

    An empty training set is an error naming the held-out season.
    """
    if train_rows.limit(1).count() == 0:
        where = f" with season {holdout} held out" if holdout is not None else ""
        raise ValueError(f"No training rows{where}: the award dataset has no other seasons.")
    return settings.estimator().fit(with_vector(train_rows))


def score_rows(model: RandomForestRegressionModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the model's ``score``."""
    return model.transform(with_vector(rows)).drop("vector")


def regression_metrics(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row: n, mae, mse, rmse and r2 of ``score`` against ``label``.

    r2 is 1 - mse / population variance of the labels, NULL when that
    variance is 0 or there are no rows.
    """
    err = F.col(score).cast("double") - F.col(label).cast("double")
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.var_pop(F.col(label).cast("double")).alias("_var"),
    ).select(
        "n", "mae", "mse",
        F.sqrt("mse").alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.col("mse"), F.when(F.col("_var") > 0, F.col("_var")))).alias("r2"),
    )


@dataclass
class TrainingResult:
    """What one train-and-evaluate run produces; nothing is discarded."""

    model: RandomForestRegressionModel
    rows: DataFrame
    predictions: DataFrame
    metrics: DataFrame
    n_train: int
    n_test: int


def train_and_evaluate(dataset: DataFrame, holdout: int = HOLDOUT_SEASON, past_only: bool = False,
                       settings: ForestSettings = ForestSettings()) -> TrainingResult:
    """Split the dataset, fit on train, score test, and measure the error.

    The split rows are written once to the checkpoint folder, so the award
    dataset is computed a single time for both splits.
    """
    rows = materialize(feature_vectors(holdout_split(dataset, holdout, past_only))
                       .withColumn("split", split_column(holdout, past_only)))
    train = rows.filter(F.col("split") == TRAIN)
    test = rows.filter(F.col("split") == TEST)
    n_train, n_test = train.count(), test.count()
    model = fit_forest(train, settings, holdout)
    predictions = score_rows(model, test)
    metrics = regression_metrics(predictions).select(
        F.lit(n_train).cast("bigint").alias("n_train"),
        F.col("n").cast("bigint").alias("n_test"),
        "mae", "mse", "rmse", "r2",
    )
    return TrainingResult(model, rows, predictions, metrics, n_train, n_test)


def baseline_metrics(dataset: DataFrame, holdout: int = HOLDOUT_SEASON) -> DataFrame:
    """Error of predicting the mean train share for every test row."""
    rows = holdout_split(dataset, holdout).select("Share", "split")
    mean_share = rows.filter(F.col("split") == TRAIN).agg(F.avg(F.col("Share").cast("double"))).first()[0]
    test = rows.filter(F.col("split") == TEST).select(
        F.col("Share").alias("label"), F.lit(mean_share).cast("double").alias("score"))
    return regression_metrics(test).select(
        F.col("n").cast("bigint").alias("n_test"),
        F.lit(mean_share).cast("double").alias("baseline_score"),
        "mae", "mse", "rmse", "r2",
    )


def feature_importance(spark: SparkSession, model: RandomForestRegressionModel) -> DataFrame:
    """One row per feature: normalized impurity decrease and its rank."""
    values = model.featureImportances.toArray().tolist()
    rows = [(name, float(values[i]) if i < len(values) else 0.0) for i, name in enumerate(FEATURES)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    order = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return df.withColumn("rank", F.row_number().over(order))


# --------------------------------------------------------------------------
# Backtests and leaderboards


def rolling_backtest(dataset: DataFrame, first_season: int = 2016, last_season: int = 2025,
                     settings: ForestSettings = ForestSettings()) -> tuple[DataFrame, DataFrame]:
    """Refit once per season on earlier seasons and score that season.

    Returns the per-season metrics and the scored rows of every season, with the
    mean label that the season's model learned from as ``guess``. Seasons without
    dataset rows are skipped.
    """
    rows = materialize(feature_vectors(dataset).filter(F.col("Season") <= last_season))
    present = sorted(r[0] for r in rows.filter(F.col("Season") >= first_season)
                     .select("Season").distinct().collect())
    metrics, scored = [], []
    for season in present:
        train = rows.filter(F.col("Season") < season)
        test = rows.filter(F.col("Season") == season)
        n_train, guess = train.agg(F.count(F.lit(1)), F.avg("label")).first()
        model = fit_forest(train, settings, season)
        predictions = score_rows(model, test).withColumn("guess", F.lit(guess).cast("double"))
        scored.append(predictions)
        metrics.append(regression_metrics(predictions).select(
            F.lit(season).cast("int").alias("season"),
            F.lit(n_train).cast("bigint").alias("n_train"),
            F.col("n").cast("bigint").alias("n_test"),
            "mae", "mse", "rmse", "r2",
        ))
    if not metrics:
        spark = dataset.sparkSession
        empty_metrics = spark.createDataFrame(
            [], "season int, n_train bigint, n_test bigint, mae double, mse double, rmse double, r2 double")
        return empty_metrics, rows.limit(0).withColumns({name: F.lit(None).cast("double") for name in ("score", "guess")})
    union_metrics, union_scored = metrics[0], scored[0]
    for m, s in zip(metrics[1:], scored[1:]):
        union_metrics = union_metrics.unionByName(m)
        union_scored = union_scored.unionByName(s)
    return union_metrics, union_scored


def gain_over_guess(scored: DataFrame, draws: int = 20_000, seed: int = 42) -> DataFrame:
    """How much smaller the squared error of ``score`` is than that of ``guess``.

    One row per season, and one for all of them (``season`` NULL), whose ``low``
    and ``high`` bound the middle 95% of its gain when seasons are drawn again
    with replacement. Rows are added up once; the draws use one row per season.
    """
    def squared(column: str):
        return (F.col(column) - F.col("label").cast("double")) ** 2

    totals = materialize(scored.groupBy(F.col("Season").alias("season")).agg(
        F.count(F.lit(1)).alias("n_test"), F.sum(squared("guess")).alias("guess_sum"),
        F.sum(squared("score")).alias("model_sum")))

    def errors(rows: DataFrame) -> DataFrame:
        return rows.withColumns({name: F.try_divide(f"{name[:5]}_sum", "n_test") for name in ("guess_mse", "model_mse")}
                                ).withColumn("gain", F.col("guess_mse") - F.col("model_mse"))

    sums = [F.sum(name).alias(name) for name in ("n_test", "guess_sum", "model_sum")]
    seasons = totals.count()
    numbered = totals.withColumn("place", F.row_number().over(Window.orderBy("season")) - 1)
    drawn = totals.sparkSession.range(draws * seasons).select(
        F.floor(F.col("id") / max(seasons, 1)).alias("draw"),
        F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(max(seasons, 1))).alias("place"))
    redrawn = errors(drawn.join(F.broadcast(numbered), "place").groupBy("draw").agg(*sums))
    low, high = (F.percentile("gain", F.lit(share)).alias(name) for name, share in (("low", 0.025), ("high", 0.975)))
    overall = errors(totals.agg(*sums).where(F.col("n_test") > 0)).crossJoin(F.broadcast(redrawn.agg(low, high)))
    columns = ("season", "n_test", "guess_mse", "model_mse", "gain", "low", "high")
    missing = F.lit(None)
    each = errors(totals).withColumns({name: missing.cast("double") for name in ("low", "high")})
    return each.select(*columns).unionByName(overall.withColumn("season", missing.cast("int")).select(*columns))


def winner_hits(scored: DataFrame) -> DataFrame:
    """Per season: actual top vote-getter, the model's top stint and whether they agree."""
    best_share = F.max_by(F.col("PlayerId"), F.struct(F.col("label"), -F.col("PlayerId")))
    best_score = F.max_by(F.col("PlayerId"), F.struct(F.col("score"), -F.col("PlayerId")))
    return scored.groupBy(F.col("Season").alias("season")).agg(
        F.when(F.max("label") > 0, best_share).alias("actual_player_id"),
        best_score.alias("predicted_player_id"),
    ).withColumn("hit", F.col("actual_player_id") == F.col("predicted_player_id"))


def rank_candidates(dataset: DataFrame, season: int = 2025, top: int = 10,
                    settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Fit on earlier seasons, score ``season`` and list the ``top`` stints."""
    rows = materialize(feature_vectors(dataset).filter(F.col("Season") <= season))
    model = fit_forest(rows.filter(F.col("Season") < season), settings, season)
    scored = score_rows(model, rows.filter(F.col("Season") == season))
    stints = scored.groupBy("PlayerId", "TeamId").agg(F.max("score").alias("score"))
    best = stints.orderBy(F.col("score").desc(), "PlayerId", "TeamId").limit(top)
    order = Window.orderBy(F.col("score").desc(), "PlayerId", "TeamId")
    return best.select(F.row_number().over(order).alias("rank"), "PlayerId", "TeamId", "score")


# --------------------------------------------------------------------------
# Export, persistence and tuning


def export_splits(dataset: DataFrame, train_dir: str, test_dir: str,
                  holdout: int = HOLDOUT_SEASON) -> DataFrame:
    """Write the train and test rows as folders of headered CSV parts.

    An existing folder is an error and stays unchanged. The dataset is
    materialized once for both writes. Returns the data lines per folder,
    counted from what was written.
    """
    spark = dataset.sparkSession
    columns = dataset.columns
    rows = materialize(holdout_split(dataset, holdout))
    for split, folder in ((TRAIN, train_dir), (TEST, test_dir)):
        write_csv(rows.filter(F.col("split") == split).select(*columns), folder)
    schema = training_csv_schema(columns)
    counts = [(split, read_csv_typed(spark, folder, schema).count())
              for split, folder in ((TRAIN, train_dir), (TEST, test_dir))]
    return spark.createDataFrame(counts, "split string, row_count bigint")


def training_csv_schema(dataset_columns, string_columns=("TeamId", "League", "Award")):
    """The positional schema of an exported split, typed for learning."""
    from pyspark.sql.types import (BooleanType, FloatType, IntegerType, LongType, StringType,
                                   StructField, StructType)

    special = {"PlayerId": LongType(), "Season": IntegerType(), "WonAward": BooleanType()}
    fields = []
    for name in dataset_columns:
        if name in special:
            dtype = special[name]
        elif name in string_columns:
            dtype = StringType()
        else:
            dtype = FloatType()
        fields.append(StructField(name, dtype, True))
    return StructType(fields)


def read_training_csv(spark: SparkSession, folders: dict, dataset_columns) -> DataFrame:
    """Read exported split folders with the full schema, bound by position.

    ``folders`` maps a split name to its folder; the header line is skipped.
    """
    schema = training_csv_schema(dataset_columns)
    frames = [read_csv_typed(spark, folder, schema).select(F.lit(split).alias("split"), "*")
              for split, folder in folders.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def save_and_reload(result: TrainingResult, path: str) -> DataFrame:
    """Save the fitted model to a new folder, load it back as a separate
    model object and compare the two models' scores on the test rows."""
    result.model.write().save(path)
    loaded = RandomForestRegressionModel.load(path)
    test = with_vector(result.rows.filter(F.col("split") == TEST))
    both = loaded.setPredictionCol("reloaded").transform(result.model.transform(test))
    return both.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_scored"),
        F.coalesce(F.max(F.abs(F.col("score") - F.col("reloaded"))), F.lit(0.0)).alias("max_abs_diff"),
    )


def tune_forest(dataset: DataFrame, holdout: int = HOLDOUT_SEASON, folds: int = 3,
                depths=(3, 6), tree_counts=(20,), settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Choose depth and tree count by season-grouped cross-validation on the
    training seasons, refit with the best and evaluate on the held-out season.

    Folds are whole seasons (a hash of the season), so one season's rows
    never sit on both sides of a fold. Returns one row per candidate with
    its cross-validated RMSE; the chosen row carries the held-out metrics.
    """
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    rows = materialize(feature_vectors(holdout_split(dataset, holdout))
                       .withColumn("split", split_column(holdout)))
    train = with_vector(rows.filter(F.col("split") == TRAIN)).withColumn(
        "fold", F.pmod(F.xxhash64("Season"), F.lit(folds)).cast("int"))
    if train.limit(1).count() == 0:
        raise ValueError(f"No training rows with season {holdout} held out.")
    forest = settings.estimator()
    grid = (ParamGridBuilder().addGrid(forest.maxDepth, list(depths))
            .addGrid(forest.numTrees, list(tree_counts)).build())
    evaluator = RegressionEvaluator(labelCol="label", predictionCol="score", metricName="rmse")
    cv = CrossValidator(estimator=forest, estimatorParamMaps=grid, evaluator=evaluator,
                        foldCol="fold", seed=settings.seed)
    fitted = cv.fit(train)
    best = min(range(len(grid)), key=lambda i: fitted.avgMetrics[i])
    held_out = regression_metrics(fitted.bestModel.transform(
        with_vector(rows.filter(F.col("split") == TEST)))).first()
    spark = dataset.sparkSession
    out = []
    for i, params in enumerate(grid):
        chosen = i == best
        out.append((
            int(params[forest.numTrees]), int(params[forest.maxDepth]), float(fitted.avgMetrics[i]), chosen,
            int(held_out["n"]) if chosen else None,
            held_out["mae"] if chosen else None,
            held_out["rmse"] if chosen else None,
            held_out["r2"] if chosen else None,
        ))
    return spark.createDataFrame(out, "num_trees int, max_depth int, cv_rmse double, selected boolean, "
                                      "n_test bigint, test_mae double, test_rmse double, test_r2 double")


# --------------------------------------------------------------------------
# Model-ready types


def coerce_for_learning(df: DataFrame, keep=("PlayerId", "Season")) -> DataFrame:
    """Booleans and strings stay; every other column becomes a 32-bit float.

    Columns in ``keep`` (the keys) keep their types, so large ids are never
    rounded by a float.
    """
    from pyspark.sql.types import BooleanType, StringType

    return df.select([
        F.col(f.name) if f.name in keep or isinstance(f.dataType, (BooleanType, StringType))
        else F.col(f.name).cast("float").alias(f.name)
        for f in df.schema
    ])


# --------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect over the raw tables), used by the tests.


def _over_dataset(select: str) -> str:
    from hoopstack.plans.award_dataset import AWARD_DATASET_SQL

    return f"WITH dataset AS ({AWARD_DATASET_SQL}) {select}"


HOLDOUT_SPLIT_SQL = _over_dataset(f"""
SELECT PlayerId, Season, TeamId, Award,
       CASE WHEN Season = {HOLDOUT_SEASON} THEN 'test' ELSE 'train' END AS split
FROM dataset WHERE Season IS NOT NULL
""")

FEATURE_VECTORS_SQL = _over_dataset("""
SELECT PlayerId, Season, TeamId, Award, CAST(Share AS FLOAT) AS label,
       [""" + ", ".join(
    f"CASE WHEN {c} IS NULL OR isnan(CAST({c} AS FLOAT)) THEN 0.0 "
    f"ELSE CAST(CAST({c} AS FLOAT) AS DOUBLE) END" for c in FEATURES) + """] AS features
FROM dataset
""")

BASELINE_METRICS_SQL = _over_dataset(f"""
, mean AS (SELECT avg(CAST(Share AS DOUBLE)) AS m FROM dataset WHERE Season <> {HOLDOUT_SEASON}),
test AS (SELECT CAST(Share AS DOUBLE) AS y, m FROM dataset, mean WHERE Season = {HOLDOUT_SEASON})
SELECT count(y) AS n_test, (SELECT m FROM mean) AS baseline_score, avg(abs(y - m)) AS mae,
       avg((y - m) * (y - m)) AS mse, sqrt(avg((y - m) * (y - m))) AS rmse,
       1 - avg((y - m) * (y - m)) / NULLIF(var_pop(y), 0) AS r2
FROM test
""")

EXPORT_COUNTS_SQL = _over_dataset(f"""
SELECT split, count(*) AS row_count FROM (
    SELECT CASE WHEN Season = {HOLDOUT_SEASON} THEN 'test' ELSE 'train' END AS split
    FROM dataset WHERE Season IS NOT NULL) GROUP BY split
""")


def _training_csv_sql() -> str:
    from hoopstack.plans.award_dataset import DATASET_COLUMNS

    keep = {"PlayerId", "Season", "TeamId", "League", "Award", "WonAward"}
    cols = ", ".join(c if c in keep else f"CAST({c} AS FLOAT) AS {c}" for c in DATASET_COLUMNS)
    return _over_dataset(f"""
SELECT CASE WHEN Season = {HOLDOUT_SEASON} THEN 'test' ELSE 'train' END AS split, {cols}
FROM dataset WHERE Season IS NOT NULL
""")


READ_TRAINING_CSV_SQL = _training_csv_sql()
