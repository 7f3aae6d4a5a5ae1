"""Training data, scaling, forest fitting, cross-validation and metrics.

The model is one ``PipelineModel``: a SQL step that z-scores each input
with the training means and population deviations and fills missing values
with -1, a ``VectorAssembler`` holding the ordered input names, and the random
forest. Saving the pipeline saves scaler, names and forest together.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.functions.hashing import md5_bucket
from velocast.operators.forests import ForestRegressor, ForestSettings
from velocast.schemas import REQUIRED_FEATURE_COLUMNS, WEATHER_MEASURES
from velocast.sources.feature_store import require_columns

# Model inputs in order; weather measures follow when the table has them.
BASE_INPUTS = [
    "hour",
    "avg_duration_min",
    "day_of_week",
    "is_weekend",
    "prev_hour_trips",
    "prev_day_trips",
    "prev_week_trips",
]
NON_INPUTS = {"trips", "ds", "start_station_id"}
SPLIT_SEED = 42
TEST_SHARE_BUCKETS = 5  # one bucket of five is held out (about 20%)
N_FOLDS = 5
MISSING_FILL = -1.0
FITS_AT_ONCE = 5


def model_inputs(columns: list[str]) -> list[str]:
    """Ordered model inputs: every column but trips, ds and station, base inputs first."""
    inputs = [c for c in BASE_INPUTS if c in columns]
    extra = [c for c in columns if c not in NON_INPUTS and c not in inputs and c != "label"]
    weather = [c for c in WEATHER_MEASURES if c in extra]
    return inputs + weather + [c for c in extra if c not in weather]


def training_columns(features: DataFrame) -> DataFrame:
    """Key, label (trips as double) and the inputs in model order; fails on missing columns."""
    require_columns(features.columns, REQUIRED_FEATURE_COLUMNS)
    inputs = [c for c in model_inputs(features.columns) if c != "hour"]
    return features.select(
        "start_station_id", "ds", "hour", F.col("trips").cast("double").alias("label"), *inputs
    )


def _split_key(prefix: str) -> F.Column:
    return F.concat_ws(":", F.lit(prefix), F.col("start_station_id"), F.col("ds"), F.col("hour").cast("string"))


def train_test_split(features: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Adds ``split`` (test when the row's MD5 bucket of five is 0) and ``fold`` 0-4 for train rows."""
    test = md5_bucket(_split_key(str(seed)), TEST_SHARE_BUCKETS) == 0
    fold = md5_bucket(_split_key(f"{seed}:fold"), N_FOLDS)
    return features.withColumn("split", F.when(test, F.lit("test")).otherwise(F.lit("train"))).withColumn(
        "fold", F.when(~test, fold)
    )


def fit_scaler(train: DataFrame, inputs: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population deviation of each input over non-null training values (one pass)."""
    aggs = []
    for c in inputs:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    row = train.agg(*aggs).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in inputs}


def _num(value: float) -> str:
    return repr(float(value))


def scaled_column_sql(name: str, mean: float | None, sd: float | None, fill: float | None) -> str:
    """SQL for one z-scored input; a zero deviation divides by 1, missing stays null unless filled."""
    if mean is None or sd is None:
        z = "CAST(NULL AS DOUBLE)"
    else:
        divisor = 1.0 if sd == 0 or math.isnan(sd) else sd
        z = f"((CAST(`{name}` AS DOUBLE) - {_num(mean)}) / {_num(divisor)})"
    if fill is not None:
        z = f"coalesce({z}, {_num(fill)})"
    return f"{z} AS `z_{name}`"


def scaler_step(stats: dict, fill: float | None = MISSING_FILL) -> SQLTransformer:
    cols = ", ".join(scaled_column_sql(c, m, s, fill) for c, (m, s) in stats.items())
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


def standardize(df: DataFrame, stats: dict) -> DataFrame:
    """Adds z_<input> columns (nulls kept) using the fitted training statistics."""
    return scaler_step(stats, fill=None).transform(df)


def model_pipeline(stats: dict, settings: ForestSettings = ForestSettings()) -> Pipeline:
    inputs = list(stats)
    assembler = VectorAssembler(inputCols=[f"z_{c}" for c in inputs], outputCol="features")
    return Pipeline(stages=[scaler_step(stats), assembler, ForestRegressor(settings)])


def fixed_layout(train: DataFrame, partitions: int) -> DataFrame:
    """The rows in an order and partitioning that follow from their values alone.

    Bootstrap samples are drawn by position, so equal rows then give equal forests.
    """
    return train.repartition(partitions, *train.columns).sortWithinPartitions(*train.columns)


def fit_model(train: DataFrame, stats: dict, settings: ForestSettings = ForestSettings()) -> PipelineModel:
    """Fit scaler-fill-assemble-forest on the training rows (label column required)."""
    return model_pipeline(stats, settings).fit(fixed_layout(train, settings.partitions))


def model_input_names(model: PipelineModel) -> list[str]:
    assembler = next(s for s in model.stages if isinstance(s, VectorAssembler))
    return [c[2:] for c in assembler.getInputCols()]


def side_by_side(spark: SparkSession, fit: Callable, parts: Iterable) -> list:
    """``fit`` of each part, a few at a time: cores that one fit's last tasks leave idle work for the next."""
    with ThreadPool(FITS_AT_ONCE) as pool:
        return pool.map(inheritable_thread_target(spark)(fit), parts, chunksize=1)


def cross_validate(
    train: DataFrame, stats: dict, settings: ForestSettings = ForestSettings(), n_folds: int = N_FOLDS
) -> DataFrame:
    """RMSE per fold of a forest fitted on the other folds (scaler fitted once on all train rows)."""
    spark = train.sparkSession
    prepared = model_pipeline(stats, settings).getStages()
    scale, assemble, regressor = prepared
    vectors = assemble.transform(scale.transform(fixed_layout(train, settings.partitions))).select("fold", "label", "features").cache()
    cores = spark.sparkContext.defaultParallelism

    def score(f: int) -> tuple[int, int, float]:
        held = vectors.filter(F.col("fold") == f).coalesce(cores)
        fitted = regressor.fit(vectors.filter(F.col("fold") != f))
        scored = fitted.transform(held)
        m = scored.agg(
            F.count(F.lit(1)).alias("n"), F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("rmse")
        ).first()
        return f, m["n"], m["rmse"]

    rows = side_by_side(spark, score, range(n_folds))
    vectors.unpersist()
    return spark.createDataFrame(rows, "fold INT, n_rows BIGINT, rmse DOUBLE")


def regression_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """n_rows, RMSE, MAE and R2 (1 - SSE/SST; 1.0 or 0.0 when the labels are constant)."""
    e = F.col(prediction).cast("double") - F.col(label).cast("double")
    agg = scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(e * e).alias("_mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.var_pop(F.col(label).cast("double")).alias("_var"),
    )
    r2 = F.when(F.col("_var") > 0, 1 - F.col("_mse") / F.col("_var")).when(
        F.col("_var") == 0, F.when(F.col("_mse") == 0, F.lit(1.0)).otherwise(F.lit(0.0))
    )
    return agg.select("n_rows", F.sqrt("_mse").alias("rmse"), "mae", r2.alias("r2"))


def cv_summary(fold_scores: DataFrame) -> DataFrame:
    """Number of folds, mean and population deviation of the fold RMSEs."""
    return fold_scores.agg(
        F.count(F.lit(1)).cast("int").alias("n_folds"),
        F.avg("rmse").alias("cv_rmse_mean"),
        F.stddev_pop("rmse").alias("cv_rmse_std"),
    )


def feature_importance(model: PipelineModel) -> list[tuple[str, float]]:
    """Impurity importances of the forest by input name (normalized to sum to 1)."""
    names = model_input_names(model)
    weights = model.stages[-1].importances()
    return [(name, float(weights[i])) for i, name in enumerate(names)]


def holdout_frame(features: DataFrame) -> DataFrame:
    """Training columns with split and fold."""
    cols = training_columns(features)
    return train_test_split(cols)
