"""The training job and queries over its steps.

The feature table is small next to the trips it summarizes (one row per
station-hour); it is read once, split by a hash of its key and cached while
the forests are fitted on the executors.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.operators import demand, weather
from velocast.operators import training as T
from velocast.operators.joins import join_checked
from velocast.plans.features import landed_features, run_feature_job
from velocast.sources import feature_store, run_history
from velocast.sources.landing import read_landed
from velocast.schemas import WEATHER_MEASURES
from velocast.session import ensure_checkpoint_dir, run_folder

log = logging.getLogger(__name__)


@dataclass
class Holdout:
    """A feature table split for training, with its fitted scaler statistics."""

    frame: DataFrame
    inputs: list[str]
    stats: dict

    @property
    def train(self) -> DataFrame:
        return self.frame.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.frame.filter(F.col("split") == "test")


def prepare_holdout(features: DataFrame) -> Holdout:
    frame = T.holdout_frame(features).cache()
    inputs = T.model_inputs(features.columns)
    stats = T.fit_scaler(frame.filter(F.col("split") == "train"), inputs)
    return Holdout(frame, inputs, stats)


def new_run_id() -> int:
    """A run id from the UTC clock: yyyyMMddHHmmssSSS."""
    return int(dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")[:17])


@dataclass
class TrainingRun:
    run_id: int
    model_uri: str
    metrics: dict
    n_train: int
    n_test: int


def train_and_evaluate_table(
    spark: SparkSession,
    features_path: str,
    runs_path: str,
    history_path: str,
    settings: T.ForestSettings = T.ForestSettings(),
    annotate=None,
) -> TrainingRun:
    """Read a stored feature table, train and evaluate, save the model and append run metrics.

    The model is saved under ``<runs_path>/run-<run_id>/model``; the run's
    metrics document is appended to the run history at ``history_path``.
    ``annotate``, if given, maps the metrics to extra fields stored with them
    (such as the promotion decision).
    """
    holdout = prepare_holdout(feature_store.scan_features(spark, features_path))
    train, test = holdout.train, holdout.test
    steps = [lambda: T.cv_summary(T.cross_validate(train, holdout.stats, settings)).first(), lambda: T.fit_model(train, holdout.stats, settings)]
    cv, model = T.side_by_side(spark, lambda step: step(), steps)
    scored = model.transform(test)
    m = T.regression_metrics(scored).first()
    importance = dict(T.feature_importance(model))
    counts = {r["split"]: r["n"] for r in holdout.frame.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    run_id = new_run_id()
    model_uri = f"{runs_path}/run-{run_id}/model"
    model.write().overwrite().save(model_uri)
    metrics = {
        "rmse": m["rmse"],
        "mae": m["mae"],
        "r2": m["r2"],
        "cv_rmse_mean": cv["cv_rmse_mean"],
        "cv_rmse_std": cv["cv_rmse_std"],
        "feature_importance": importance,
        "timestamp": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(),
    }
    if annotate is not None:
        metrics.update(annotate(metrics))
    run_history.append_run(spark, history_path, run_id, model_uri, metrics)
    holdout.frame.unpersist()
    log.info("run %s: rmse %s", run_id, m["rmse"])
    return TrainingRun(run_id, model_uri, metrics, counts.get("train", 0), counts.get("test", 0))


def run_row(spark: SparkSession, run: TrainingRun) -> DataFrame:
    m = run.metrics
    row = [
        (
            run.n_train,
            run.n_test,
            m["rmse"],
            m["mae"],
            m["r2"],
            m["cv_rmse_mean"],
            m["cv_rmse_std"],
            m["feature_importance"],
            m["timestamp"],
        )
    ]
    schema = (
        "n_train BIGINT, n_test BIGINT, rmse DOUBLE, mae DOUBLE, r2 DOUBLE, cv_rmse_mean DOUBLE, "
        "cv_rmse_std DOUBLE, feature_importance MAP<STRING, DOUBLE>, trained_at STRING"
    )
    return spark.createDataFrame(row, schema)


@dataclass
class Workspace:
    """Folders of one run of the jobs: feature table, models and run history."""

    features: str
    runs: str
    history: str


def workspace(spark: SparkSession) -> Workspace:
    base = run_folder(spark, "training")
    return Workspace(f"{base}/features", f"{base}/models", f"{base}/run_history")


def trained_run(spark: SparkSession, data_dir: str) -> tuple[Workspace, TrainingRun]:
    """Build and store features from the landed files, then run the training job."""
    ws = workspace(spark)
    lines = read_landed(spark, data_dir, "trip_csv_lines")
    members = read_landed(spark, data_dir, "archive_members")
    run_feature_job(spark, lines, members, ws.features)
    return ws, train_and_evaluate_table(spark, ws.features, ws.runs, ws.history)


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    _, run = trained_run(spark, data_dir)
    return run_row(spark, run)


# Queries over single steps of the job.


def _holdout(spark: SparkSession, data_dir: str) -> Holdout:
    """The landed features, stored first: a cached plan keeps all partitions of its last shuffle, and each costs a scoring task."""
    ensure_checkpoint_dir(spark)
    return prepare_holdout(landed_features(spark, data_dir).checkpoint())


def training_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.training_columns(landed_features(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.train_test_split(landed_features(spark, data_dir)).select(
        "start_station_id", "ds", "hour", "split", "fold"
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _holdout(spark, data_dir)
    scaled = T.standardize(h.frame, h.stats)
    return scaled.select("start_station_id", "ds", "hour", "split", *[f"z_{c}" for c in h.inputs])


def _fitted(spark: SparkSession, data_dir: str) -> tuple[Holdout, PipelineModel]:
    h = _holdout(spark, data_dir)
    return h, T.fit_model(h.train, h.stats)


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tree of the fitted forest: its node count and depth."""
    h, model = _fitted(spark, data_dir)
    n_train = h.train.count()
    return model.stages[-1].trees().select("tree", "num_nodes", "depth", F.lit(n_train).cast("bigint").alias("n_train_rows"))


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _holdout(spark, data_dir)
    return T.cross_validate(h.train, h.stats)


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    h, model = _fitted(spark, data_dir)
    return model.transform(h.test).select("start_station_id", "ds", "hour", "label", "prediction")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model = _fitted(spark, data_dir)
    return spark.createDataFrame(T.feature_importance(model), "feature STRING, importance DOUBLE")


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the fitted model and of the same model saved and loaded back."""
    h, model = _fitted(spark, data_dir)
    uri = f"{run_folder(spark, 'models')}/model"
    model.write().overwrite().save(uri)
    reloaded = PipelineModel.load(uri)
    key = ["start_station_id", "ds", "hour"]
    live = model.transform(h.test).select(*key, "prediction")
    again = reloaded.transform(h.test).select(*key, F.col("prediction").alias("reloaded_prediction"))
    return live.join(again, key, "inner")


def _stand_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows scored with the previous-hour count as a stand-in predictor."""
    split = T.train_test_split(landed_features(spark, data_dir))
    return split.filter(F.col("prev_hour_trips").isNotNull()).select(
        "split",
        "fold",
        F.col("trips").cast("double").alias("label"),
        F.col("prev_hour_trips").cast("double").alias("prediction"),
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.regression_metrics(_stand_in(spark, data_dir).filter(F.col("split") == "test"))


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _stand_in(spark, data_dir).filter(F.col("split") == "train")
    folds = rows.groupBy("fold").agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("rmse")
    )
    return T.cv_summary(folds)


def backtest_months(features: DataFrame, settings: T.ForestSettings = T.ForestSettings()) -> DataFrame:
    """Train on each month, forecast the one after it, and compare with the same hour of the week before.

    The forest doesn't get the mean ride length, which is known only once an hour is over.
    Where there was no hour a week before, the stand-in is the training month's mean. One
    row per month whose month before has rows too; no row of a month reaches its own training.
    """
    spark = features.sparkSession
    ensure_checkpoint_dir(spark)
    lagged = demand.calendar_lags(features, {"week_before": 168})
    rows = T.training_columns(features).join(lagged.select("start_station_id", "ds", "hour", "week_before"), ["start_station_id", "ds", "hour"])
    rows = rows.withColumn("month", F.trunc(F.to_date("ds"), "month")).checkpoint()
    inputs = [c for c in T.model_inputs(features.columns) if c != "avg_duration_min"]
    months = {r["month"] for r in rows.select("month").distinct().collect()}

    def score(month: dt.date) -> tuple:
        before = (month - dt.timedelta(days=1)).replace(day=1)
        train, test = (rows.filter(F.col("month") == F.lit(m)) for m in (before, month))
        facts = train.agg(F.count(F.lit(1)), F.avg("label")).first()
        model = T.fit_model(train, T.fit_scaler(train, inputs), settings)
        scored = model.transform(test).withColumn("naive", F.coalesce(F.col("week_before").cast("double"), F.lit(facts[1]))).checkpoint()
        own, naive = (T.regression_metrics(scored, prediction=c).first() for c in ("prediction", "naive"))
        return f"{month:%Y-%m}", facts[0], own["n_rows"], own["rmse"], own["mae"], naive["rmse"]

    results = T.side_by_side(spark, score, [m for m in sorted(months) if (m - dt.timedelta(days=1)).replace(day=1) in months])
    return spark.createDataFrame(results, "month STRING, n_train BIGINT, n_test BIGINT, rmse DOUBLE, mae DOUBLE, naive_rmse DOUBLE")


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each month's model would have forecast the following month."""
    return backtest_months(landed_features(spark, data_dir))


def compare_weather(
    spark: SparkSession, features_path: str, ws: Workspace, readings: DataFrame, settings: T.ForestSettings = T.ForestSettings()
) -> DataFrame:
    """Train with and without weather on the same rows of a stored feature table that has it.

    Both models are saved and both runs' metrics appended to the run history. Returns one
    row for each set of inputs, ``base`` and ``weather``.
    """
    features = feature_store.scan_features(spark, features_path)
    holdout = prepare_holdout(features)
    hours = weather.weather_hourly_average(readings).select(F.col("ds").alias("day"), F.col("hour").alias("reading_hour"))
    known = (F.to_date("ds") == F.col("day")) & (F.col("hour") == F.col("reading_hour"))
    with_readings = join_checked(features, hours, known, "left_semi").count()

    def fit(name: str) -> tuple:
        stats = {c: s for c, s in holdout.stats.items() if name == "weather" or c not in WEATHER_MEASURES}
        model = T.fit_model(holdout.train, stats, settings)
        return name, stats, model, T.regression_metrics(model.transform(holdout.test)).first()

    n_train, results = holdout.train.count(), []
    for name, stats, model, m in T.side_by_side(spark, fit, ["base", "weather"]):
        importance = dict(T.feature_importance(model))
        run_id = new_run_id()
        uri = f"{ws.runs}/run-{run_id}/model"
        model.write().overwrite().save(uri)
        trained_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat()
        metrics = {k: m[k] for k in ("rmse", "mae", "r2")} | {"feature_importance": importance, "feature_set": name, "timestamp": trained_at}
        run_history.append_run(spark, ws.history, run_id, uri, metrics)
        results.append((name, len(stats), n_train, m["n_rows"], with_readings, m["rmse"], m["mae"], m["r2"], importance))
    holdout.frame.unpersist()
    return spark.createDataFrame(
        results,
        "feature_set STRING, n_inputs INT, n_train BIGINT, n_test BIGINT, n_with_weather BIGINT, rmse DOUBLE, mae DOUBLE, r2 DOUBLE, "
        "feature_importance MAP<STRING, DOUBLE>",
    )


def compare_weather_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the feature table with the hour's weather, and tell whether weather improves the demand model."""
    ws = workspace(spark)
    lines, members, readings = (read_landed(spark, data_dir, t) for t in ("trip_csv_lines", "archive_members", "weather_data"))
    run_feature_job(spark, lines, members, ws.features, readings)
    return compare_weather(spark, ws.features, ws, readings)
