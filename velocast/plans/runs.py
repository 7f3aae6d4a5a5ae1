"""Queries over the training run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velocast.operators import serving
from velocast.sources.landing import read_landed
from velocast.sources.run_history import parse_run_metrics


def run_metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_run_metrics(read_landed(spark, data_dir, "run_metrics"))


def promotion_gate(spark: SparkSession, data_dir: str, baseline: float = serving.DEFAULT_BASELINE) -> DataFrame:
    return serving.promotion_gate(run_metrics_table(spark, data_dir), baseline).select("run_id", "rmse", "decision")


def current_model(spark: SparkSession, data_dir: str, baseline: float = serving.DEFAULT_BASELINE) -> DataFrame:
    return serving.current_model(run_metrics_table(spark, data_dir), baseline)


def served_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which model was served from when until when, each promoted against the one before it."""
    return serving.served_models(parse_run_metrics(read_landed(spark, data_dir, "run_metrics")))
