"""The nightly job: pick the training month, build features, train, evaluate and promote."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.operators import serving
from velocast.plans.features import run_feature_job
from velocast.plans.training import train_and_evaluate_table, workspace
from velocast.sources.archives import select_training_month
from velocast.sources.landing import read_landed


class NoTrainingMonthError(RuntimeError):
    """A system has no landed archive for either candidate month."""


def chosen_months(members: DataFrame, run_date: dt.date) -> DataFrame:
    """The training archive of every system; fails if any system has none."""
    months = select_training_month(members, run_date)
    missing = months.filter(F.col("error").isNotNull()).select("system").collect()
    if missing:
        raise NoTrainingMonthError("no training archive for: " + ", ".join(r["system"] for r in missing))
    return months


def retrain_and_promote_run(
    spark: SparkSession,
    lines: DataFrame,
    members: DataFrame,
    history_path: str,
    features_path: str,
    runs_path: str,
    run_date: dt.date,
    baseline: float = serving.DEFAULT_BASELINE,
) -> DataFrame:
    """One nightly run; returns n_feature_rows, rmse and the promotion decision.

    Fails, writing nothing, when any system lacks an archive for both months.
    """
    months = chosen_months(members, run_date)
    chosen = months.select(F.col("archive_path"))
    archive_members = members.join(chosen, "archive_path", "left_semi")
    archive_lines = lines.filter(F.col("member_name").isNotNull()).join(
        chosen.withColumnRenamed("archive_path", "source_path"), "source_path", "left_semi"
    )
    features = run_feature_job(spark, archive_lines, archive_members, features_path)
    n_rows = features.count()
    run = train_and_evaluate_table(
        spark,
        features_path,
        runs_path,
        history_path,
        annotate=lambda m: {"decision": serving.gate_decision(m["rmse"], baseline)},
    )
    return spark.createDataFrame(
        [(n_rows, run.metrics["rmse"], run.metrics["decision"])],
        "n_feature_rows BIGINT, rmse DOUBLE, decision STRING",
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, run_date: str = "2025-09-15", baseline: float = serving.DEFAULT_BASELINE
) -> DataFrame:
    """Nightly run over the landed data, on a run history seeded with the landed runs."""
    chosen_months(read_landed(spark, data_dir, "archive_members"), dt.date.fromisoformat(run_date))
    ws = workspace(spark)
    read_landed(spark, data_dir, "run_metrics").write.mode("overwrite").parquet(ws.history)
    return retrain_and_promote_run(
        spark,
        read_landed(spark, data_dir, "trip_csv_lines"),
        read_landed(spark, data_dir, "archive_members"),
        ws.history,
        ws.features,
        ws.runs,
        dt.date.fromisoformat(run_date),
        baseline,
    )
