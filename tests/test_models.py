"""Model invariants: the forest learns a planted signal, importances sum to 1, saved models reload."""

import random
from threading import Barrier

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from velocast.operators import training
from velocast.plans.training import prepare_holdout
from velocast.session import run_folder


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up station-hours whose trips follow the hour of day, with a constant and an all-null input."""
    rng = random.Random(7)
    rows = []
    for day in range(1, 29):
        for hour in range(24):
            trips = 2 + (10 if 7 <= hour <= 9 else 0) + rng.randint(0, 1)
            rows.append(("S", f"2024-02-{day:02d}", hour, trips, 12.0, 3, 0, float(trips - 1), None, None))
    schema = (
        "start_station_id string, ds string, hour smallint, trips int, avg_duration_min float, day_of_week tinyint, "
        "is_weekend tinyint, prev_hour_trips float, prev_day_trips float, prev_week_trips float"
    )
    return spark.createDataFrame(rows, schema)


def test_split_is_independent_of_partitioning(planted):
    a = training.train_test_split(planted).select("ds", "hour", "split", "fold")
    b = training.train_test_split(planted.repartition(7, "hour")).select("ds", "hour", "split", "fold")
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.filter("split = 'test'").count() / a.count()
    assert 0.1 < share < 0.3


def test_forest_beats_the_mean_and_importances(spark, planted):
    h = prepare_holdout(planted)
    model = training.fit_model(h.train, h.stats)
    scored = model.transform(h.test)
    rmse = training.regression_metrics(scored).first()["rmse"]
    mean = h.train.agg(F.avg("label")).first()[0]
    baseline = training.regression_metrics(h.test.withColumn("prediction", F.lit(mean))).first()["rmse"]
    assert rmse < 0.5 * baseline
    weights = dict(training.feature_importance(model))
    assert sum(weights.values()) == pytest.approx(1.0, abs=1e-9)
    assert weights["avg_duration_min"] == 0.0 and weights["prev_day_trips"] == 0.0
    lo, hi = h.train.agg(F.min("label"), F.max("label")).first()
    assert scored.filter((F.col("prediction") < lo) | (F.col("prediction") > hi)).count() == 0


def test_model_round_trip(spark, planted):
    h = prepare_holdout(planted)
    model = training.fit_model(h.train, h.stats)
    uri = f"{run_folder(spark, 'test_models')}/model"
    model.write().overwrite().save(uri)
    reloaded = PipelineModel.load(uri)
    assert training.model_input_names(reloaded) == training.BASE_INPUTS
    a = model.transform(h.test).select("ds", "hour", "prediction").collect()
    b = reloaded.transform(h.test).select("ds", "hour", "prediction").collect()
    assert sorted(a) == sorted(b)


def test_cross_validation_scores_each_fold(spark, planted):
    h = prepare_holdout(planted)
    folds = training.cross_validate(h.train, h.stats).collect()
    assert [r["fold"] for r in folds] == [0, 1, 2, 3, 4]
    assert sum(r["n_rows"] for r in folds) == h.train.count()
    assert all(r["rmse"] >= 0 for r in folds)


def test_folds_are_fitted_side_by_side(spark, planted, monkeypatch):
    h, meeting, fit = prepare_holdout(planted), Barrier(5, timeout=120), training.ForestRegressor.fit

    def fit_together(*args):
        meeting.wait()
        return fit(*args)

    monkeypatch.setattr(training.ForestRegressor, "fit", fit_together)
    folds = training.cross_validate(h.train, h.stats, training.ForestSettings(num_trees=2, partitions=2)).collect()
    assert [r["fold"] for r in folds] == [0, 1, 2, 3, 4]


def test_training_columns_require_key_columns(planted):
    from velocast.sources.feature_store import MissingColumnsError

    with pytest.raises(MissingColumnsError, match="ds"):
        training.training_columns(planted.drop("ds"))
