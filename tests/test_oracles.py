"""Each query checked against an independent DuckDB statement of its result."""

import os

import pytest

from frames import compare, duckdb_frame
from velocast.plans import features, runs, snapshots, training, trip_files, trips, weather
from velocast.plans.oracles import oracle_statements

QUERIES = {
    "build_features": features.build_features_job,
    "trip_loss_report": trip_files.trip_loss_report,
    "feature_drift": trip_files.feature_drift,
    "served_models": runs.served_models,
    "full_month_features": features.full_month_features,
    "station_crosswalk": trip_files.station_crosswalk,
    "empty_station_hours": snapshots.empty_station_hours,
    "rebalancing_moves": snapshots.rebalancing_moves,
    "resolve_headers": trip_files.resolve_headers,
    "parse_trip_times": trip_files.parse_trip_times,
    "start_station_key": trip_files.start_station_key,
    "end_station_key": trip_files.end_station_key,
    "ride_minutes": trip_files.ride_minutes,
    "drop_incomplete_trips": trip_files.drop_incomplete_trips,
    "filter_ride_length": trip_files.filter_ride_length,
    "normalize_trips": trip_files.normalize_trips,
    "union_trip_vintages": trip_files.union_trip_vintages,
    "date_hour_bucket": trip_files.date_hour_bucket,
    "hourly_demand": trip_files.hourly_demand,
    "calendar_features": trip_files.calendar_features,
    "lag_prev_hour": trip_files.lag_prev_hour,
    "lag_prev_day": trip_files.lag_prev_day,
    "lag_prev_week": trip_files.lag_prev_week,
    "calendar_lags": trip_files.calendar_lags,
    "cast_feature_schema": trip_files.cast_feature_schema,
    "ordered_features": trip_files.ordered_features,
    "write_features": trip_files.write_features,
    "scan_features": trip_files.scan_features,
    "feature_date_bounds": trip_files.feature_date_bounds,
    "distinct_stations": trip_files.distinct_stations,
    "dataset_profile": trip_files.dataset_profile,
    "select_zip_member": trip_files.select_zip_member,
    "select_training_month": trip_files.select_training_month,
    "training_columns": training.training_columns,
    "train_test_split": training.train_test_split,
    "standardize_features": training.standardize_features,
    "regression_metrics": training.regression_metrics,
    "cv_summary": training.cv_summary,
    "validate_trips": trips.validate_trips,
    "load_trips_raw": trips.load_trips_raw,
    "check_not_null": trips.check_not_null,
    "check_time_order": trips.check_time_order,
    "check_duration": trips.check_duration,
    "check_unique_ride": trips.check_unique_ride,
    "hourly_station_stats": trips.hourly_station_stats,
    "trips_features_view": trips.trips_features_view,
    "refresh_hourly_stats": trips.refresh_hourly_stats,
    "check_rollup_key": trips.check_rollup_key,
    "daily_demand": trips.daily_demand,
    "daily_lags": trips.daily_lags,
    "daily_complete_rows": trips.daily_complete_rows,
    "trips_by_key_and_time": trips.trips_by_key_and_time,
    "station_flow_balance": trips.station_flow_balance,
    "scan_sql_table": weather.scan_sql_table,
    "weather_in_range": weather.weather_in_range,
    "join_weather": weather.join_weather,
    "weather_feature_build": weather.weather_feature_build,
    "weather_hourly_average": weather.weather_hourly_average,
    "append_snapshots": snapshots.append_snapshots,
    "ingest_station_snapshots": snapshots.ingest_station_snapshots,
    "partition_snapshots": snapshots.partition_snapshots,
    "check_column_types": snapshots.check_column_types,
    "snapshots_in_range": snapshots.snapshots_in_range,
    "flatten_station_status": snapshots.flatten_station_status,
    "snapshot_station_lookup": snapshots.snapshot_station_lookup,
    "snapshot_availability_hourly": snapshots.snapshot_availability_hourly,
    "latest_station_status": snapshots.latest_station_status,
    "promotion_gate": runs.promotion_gate,
    "current_model": runs.current_model,
}

# Every query on the odd tables (nulls, repeated rows and keys); the main ones also at the small scale.
SMALL_SCALE = [
    "build_features",
    "union_trip_vintages",
    "calendar_lags",
    "ordered_features",
    "train_test_split",
    "validate_trips",
    "hourly_station_stats",
    "daily_lags",
    "join_weather",
    "flatten_station_status",
    "latest_station_status",
    "trip_loss_report",
    "feature_drift",
    "served_models",
    "full_month_features",
    "station_crosswalk",
    "empty_station_hours",
    "rebalancing_moves",
]
CASES = [(name, "odd") for name in QUERIES] + [(name, "sf0.001") for name in SMALL_SCALE]


@pytest.mark.parametrize("name,scale", CASES)
def test_query_matches_statement(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    got = QUERIES[name](spark, data_dir).toPandas()
    want = duckdb_frame(data_dir, oracle_statements()[name])
    problems = compare(got, want)
    assert not problems, "\n".join(problems)
