"""Queries joining weather readings to the feature table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from velocast.operators import demand, weather
from velocast.plans.features import landed_features, run_feature_job
from velocast.sources.landing import read_landed
from velocast.session import ensure_checkpoint_dir, run_folder
from velocast.sources.weather_source import read_weather_range


def scan_sql_table(
    spark: SparkSession, data_dir: str, lo: str = "2025-06-01", hi: str = "2025-08-31"
) -> DataFrame:
    """Weather readings for a date range given as bound SQL parameters."""
    return read_weather_range(spark, read_landed(spark, data_dir, "weather_data"), lo, hi)


def _bounds(features: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """The feature table's date range (one aggregate row) as literals for scan pushdown."""
    row = demand.feature_date_bounds(features).first()
    return _date(row["min_ds"]), _date(row["max_ds"])


def _date(text: str | None) -> dt.date | None:
    return dt.date.fromisoformat(text) if text else None


def weather_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    lo, hi = _bounds(landed_features(spark, data_dir))
    return weather.weather_in_range(read_landed(spark, data_dir, "weather_data"), lo, hi)


def join_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features with the hour's weather; the features are checkpointed once and read twice
    (for their date bounds, then for the join)."""
    ensure_checkpoint_dir(spark)
    features = landed_features(spark, data_dir).checkpoint(eager=True)
    lo, hi = _bounds(features)
    keyed = weather.weather_in_range(read_landed(spark, data_dir, "weather_data"), lo, hi)
    joined = weather.join_weather(features, keyed)
    return joined.select(
        "start_station_id", "ds", "hour", "trips", "prev_hour_trips", *weather.WEATHER_MEASURES
    )


def weather_hourly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.weather_hourly_average(read_landed(spark, data_dir, "weather_data"))


def weather_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the feature table with the hour's averaged weather as three more inputs."""
    lines, members = (read_landed(spark, data_dir, t) for t in ("trip_csv_lines", "archive_members"))
    readings = read_landed(spark, data_dir, "weather_data")
    return run_feature_job(spark, lines, members, f"{run_folder(spark, 'features')}/features", readings)
