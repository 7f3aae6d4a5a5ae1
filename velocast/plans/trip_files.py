"""Queries over landed trip files: scanning, header resolution and clean trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.operators import demand, normalize, reports, stations
from velocast.plans.features import landed_features, report_skipped_files
from velocast.sources import archives, trip_files
from velocast.sources.feature_store import scan_features as read_feature_table
from velocast.sources.feature_store import write_features as store_features
from velocast.sources.landing import read_landed
from velocast.session import run_folder


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "trip_csv_lines")


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "archive_members")


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_files.scan_csv(_lines(spark, data_dir))


def scan_csv_gzip(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_files.scan_csv_gzip(_lines(spark, data_dir))


def scan_zip_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_files.scan_zip_csv(_lines(spark, data_dir), _members(spark, data_dir))


def select_zip_member(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.select_zip_member(_members(spark, data_dir))


def select_training_month(spark: SparkSession, data_dir: str, run_date: str = "2025-09-15") -> DataFrame:
    return archives.select_training_month(_members(spark, data_dir), dt.date.fromisoformat(run_date))


def resolve_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    headers = trip_files.read_headers(_lines(spark, data_dir))
    return trip_files.header_report(trip_files.resolve_headers(headers))


def _all_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    return normalize.trip_lines(lines, trip_files.read_headers(lines))


def _all_split_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    return normalize.resolved_lines(lines, trip_files.read_headers(lines))


def parse_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.parsed_times(_all_split_lines(spark, data_dir)).select(*normalize.LINE_KEY, "started_at", "ended_at")


def start_station_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.start_station_key(_all_split_lines(spark, data_dir)).select(*normalize.LINE_KEY, "start_station_id")


def end_station_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.end_station_key(_all_split_lines(spark, data_dir)).select(*normalize.LINE_KEY, "end_station_id")


def ride_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _all_trip_lines(spark, data_dir).select(*normalize.LINE_KEY, "ride_minutes", "duration_source")


def drop_incomplete_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.drop_incomplete_trips(_all_trip_lines(spark, data_dir)).select(*normalize.CLEAN_COLUMNS)


def filter_ride_length(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = normalize.drop_incomplete_trips(_all_trip_lines(spark, data_dir))
    return normalize.filter_ride_length(trips).select(*normalize.CLEAN_COLUMNS)


def normalize_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips of every file; files without time columns are logged and stored as a report."""
    lines = _lines(spark, data_dir)
    headers = normalize.materialized_headers(trip_files.read_headers(lines))
    report_skipped_files(spark, normalize.missing_time_columns(headers), f"{run_folder(spark, 'trips')}/skipped_files")
    return normalize.clean_trips(lines, headers).drop("vintage")


def union_trip_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.union_trip_vintages(_lines(spark, data_dir), _members(spark, data_dir))


def date_hour_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = normalize.union_trip_vintages(_lines(spark, data_dir), _members(spark, data_dir))
    return demand.date_hour_bucket(trips).select(*normalize.LINE_KEY, "start_station_id", "ds", "hour")


def _hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    headers = normalize.materialized_headers(trip_files.landed_files(lines, _members(spark, data_dir)))
    return normalize.hourly_demand_one_pass(lines, headers)


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return _hourly(spark, data_dir)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.calendar_features(_hourly(spark, data_dir)).select(
        "start_station_id", "ds", "hour", "day_of_week", "is_weekend"
    )


def lag_prev_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.row_lags(_hourly(spark, data_dir), {"prev_hour_trips": 1}).select(
        "start_station_id", "ds", "hour", "prev_hour_trips"
    )


def lag_prev_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.row_lags(_hourly(spark, data_dir), {"prev_day_trips": 24}).select(
        "start_station_id", "ds", "hour", "prev_day_trips"
    )


def lag_prev_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.row_lags(_hourly(spark, data_dir), {"prev_week_trips": 168}).select(
        "start_station_id", "ds", "hour", "prev_week_trips"
    )


def calendar_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.calendar_lags(_hourly(spark, data_dir)).select(
        "start_station_id", "ds", "hour", *demand.CLOCK_LAGS
    )


def cast_feature_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    hourly = demand.row_lags(demand.calendar_features(_hourly(spark, data_dir)))
    return demand.cast_feature_schema(hourly)


def ordered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    numbered = demand.ordered_features(landed_features(spark, data_dir))
    return numbered.select("row_no", "start_station_id", "ds", "hour", "trips")


def write_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the features, replacing what the folder held, and read them back."""
    path = f"{run_folder(spark, 'features')}/features"
    store_features(landed_features(spark, data_dir), path)
    return read_feature_table(spark, path)


def scan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{run_folder(spark, 'features')}/features"
    store_features(landed_features(spark, data_dir), path)
    return read_feature_table(spark, path)


def feature_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.feature_date_bounds(landed_features(spark, data_dir))


def distinct_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.distinct_stations(landed_features(spark, data_dir))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.dataset_profile(landed_features(spark, data_dir))


def station_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keys under which trip files of different layouts know the same station."""
    return stations.station_crosswalk(stations.station_places(_lines(spark, data_dir)))


def trip_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each trip file's lines get lost on their way into the feature table."""
    return reports.trip_loss_report(_lines(spark, data_dir), _members(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the features moved from month to month."""
    return reports.feature_drift(landed_features(spark, data_dir))
