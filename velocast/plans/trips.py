"""Queries over the raw trip table: constraint checks, the stored table and rollups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from velocast.operators import quality, rollups
from velocast.sources import trip_lookups, trip_store
from velocast.sources.landing import read_landed
from velocast.session import run_folder

UTC = dt.timezone.utc


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "trips_raw")


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.valid_trips(_trips(spark, data_dir))


def validate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_trips(_trips(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null(_trips(spark, data_dir))


def check_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_time_order(_trips(spark, data_dir))


def check_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_duration(_trips(spark, data_dir))


def check_unique_ride(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique_ride(_trips(spark, data_dir))


def load_trips_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips_raw into a new stored table and return the stored rows."""
    path = f"{run_folder(spark, 'trip_store')}/trips"
    trip_store.load_trips(spark, _trips(spark, data_dir), path)
    return trip_store.read_trip_table(spark, path).drop("start_date")


def _stored_rollup(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    folder = run_folder(spark, "trip_store")
    table, rollup = f"{folder}/trips", f"{folder}/hourly_station_stats"
    loaded = trip_store.load_trips(spark, _trips(spark, data_dir), table)
    trip_store.refresh_hourly_stats(spark, table, rollup, loaded.touched_dates)
    return table, rollup


def refresh_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips_raw, refresh the stored rollup for the touched days and return it."""
    _, rollup = _stored_rollup(spark, data_dir)
    return trip_store.read_rollup(spark, rollup)


def check_rollup_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh twice (the second changes nothing) and check the stored rollup's key."""
    table, rollup = _stored_rollup(spark, data_dir)
    trip_store.refresh_hourly_stats(spark, table, rollup)
    return rollups.check_rollup_key(trip_store.read_rollup(spark, rollup))


def trips_features_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.trips_features_view(_valid(spark, data_dir))


def hourly_station_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.hourly_station_stats(_valid(spark, data_dir))


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.daily_demand(_valid(spark, data_dir))


def daily_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.daily_lags(rollups.daily_demand(_valid(spark, data_dir)))


def daily_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand job: write station-days with all four lags and return the written table."""
    path = f"{run_folder(spark, 'daily')}/daily_features"
    rows = rollups.daily_complete_rows(rollups.daily_lags(rollups.daily_demand(_valid(spark, data_dir))))
    rows.sortWithinPartitions("start_station_id", "date").write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def trips_by_key_and_time(
    spark: SparkSession,
    data_dir: str,
    station: int = 3001,
    member: str = "casual",
    lo: dt.datetime = dt.datetime(2025, 7, 1, tzinfo=UTC),
    hi: dt.datetime = dt.datetime(2025, 7, 8, tzinfo=UTC),
) -> DataFrame:
    """Trips by start station, end station and rider class within a time range, from the lookup table."""
    path = f"{run_folder(spark, 'trip_store')}/lookups"
    trip_lookups.write_trip_lookups(_trips(spark, data_dir), path)
    keys = {"start": station, "end": station, "member": member}
    first, *others = (trip_lookups.find_trips(spark, path, lookup, key, lo, hi) for lookup, key in keys.items())
    return first.unionByName(others[0]).unionByName(others[1])


def approx_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.approx_dataset_profile(_trips(spark, data_dir))


def station_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net bikes gained or lost per station and hour (trip ends minus trip starts), from valid trips."""
    return rollups.station_flow_balance(_valid(spark, data_dir))
