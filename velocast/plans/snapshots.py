"""Queries over station-status snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from velocast.operators import monitoring, quality, rollups
from velocast.operators import snapshots as ops
from velocast.sources import snapshot_store, station_index
from velocast.sources.landing import read_landed
from velocast.session import run_folder

UTC = dt.timezone.utc


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "station_status_raw")


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed snapshots appended to a new stored table, read back."""
    path = f"{run_folder(spark, 'snapshots')}/station_status"
    snapshot_store.append_snapshots(spark, _landed(spark, data_dir), path)
    return snapshot_store.read_snapshots(spark, path)


def append_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir)


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_json_payload(_landed(spark, data_dir))


def ingest_station_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{run_folder(spark, 'snapshots')}/station_status_history"
    snapshot_store.ingest_station_snapshots(spark, _landed(spark, data_dir), path)
    return snapshot_store.read_history(spark, path)


def partition_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{run_folder(spark, 'snapshots')}/station_status_monthly"
    snapshot_store.partition_snapshots(spark, _stored(spark, data_dir), path)
    return snapshot_store.read_history(spark, path)


def snapshots_in_range(
    spark: SparkSession,
    data_dir: str,
    lo: dt.datetime = dt.datetime(2025, 8, 1, tzinfo=UTC),
    hi: dt.datetime = dt.datetime(2025, 9, 1, tzinfo=UTC),
    n: int = 10,
) -> DataFrame:
    return ops.snapshots_in_range(_stored(spark, data_dir), lo, hi, n)


def flatten_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.flatten_station_status(_stored(spark, data_dir))


def snapshot_station_lookup(spark: SparkSession, data_dir: str, station: str = "3001") -> DataFrame:
    """Every stored entry of one station, found through the index that appending keeps."""
    folder = run_folder(spark, "snapshots")
    snapshot_store.append_snapshots(spark, _landed(spark, data_dir), f"{folder}/station_status", f"{folder}/stations")
    return station_index.station_entries(spark, f"{folder}/stations", station)


def latest_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.latest_station_status(ops.flatten_station_status(_stored(spark, data_dir)))


def snapshot_availability_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean bikes and docks available per station, from the stored snapshots."""
    return ops.snapshot_availability_hourly(_stored(spark, data_dir))


def empty_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a station was seen without bikes, with its trips beside the usual ones."""
    history = rollups.hourly_station_stats(quality.valid_trips(read_landed(spark, data_dir, "trips_raw")))
    return monitoring.empty_station_hours(ops.flatten_station_status(_stored(spark, data_dir)), history)


def rebalancing_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes brought to or taken from each station other than by riders, between its successive counts."""
    trips = quality.valid_trips(read_landed(spark, data_dir, "trips_raw"))
    return monitoring.rebalancing_moves(ops.flatten_station_status(_stored(spark, data_dir)), trips)
