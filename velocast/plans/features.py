"""The feature job: landed trip files -> hourly station demand feature table.

Plan: the header lines are read once into a one-row-per-file table that is
broadcast; every data line is parsed once, both candidate ride lengths are
counted per file and station-hour with map-side partial aggregation (a hot
station only adds partial rows per task), the per-file length choice is made on
those counts, and the lag window shuffles station-hours, not trips.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from velocast.operators import demand, normalize, weather
from velocast.sources import feature_store
from velocast.sources.landing import read_landed
from velocast.sources.archives import select_zip_member
from velocast.sources.compressed_files import list_archive_members, read_archive_lines
from velocast.sources.trip_files import full_month_files, landed_files, read_headers, read_trip_files
from velocast.session import ensure_checkpoint_dir, run_folder

log = logging.getLogger(__name__)


@dataclass
class FeatureBuild:
    """The feature rows of a build and the files it could not read."""

    features: DataFrame
    skipped_files: DataFrame


def build_features(lines: DataFrame, members: DataFrame, all_members: bool = False) -> FeatureBuild:
    """Hourly station features from all landed files.

    One chosen member of each archive is read, or all its trip files with ``all_members``.
    """
    return features_of_files(lines, landed_files(lines, members, all_members))


def features_of_files(lines: DataFrame, headers: DataFrame) -> FeatureBuild:
    """Hourly station features from the files in ``headers``."""
    headers = normalize.materialized_headers(headers)
    hourly = normalize.hourly_demand_one_pass(lines, headers)
    features = demand.cast_feature_schema(demand.row_lags(demand.calendar_features(hourly)))
    return FeatureBuild(features, normalize.missing_time_columns(headers))


def report_skipped_files(spark: SparkSession, skipped: DataFrame, path: str, what: str = "files without time columns") -> int:
    """Store the report of files that could not be read, log their number and return it."""
    skipped.write.mode("overwrite").parquet(path)
    count = spark.read.parquet(path).count()
    if count:
        log.warning("skipped %d %s, listed in %s", count, what, path)
    return count


def with_weather(features: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the hour's averaged weather as three more inputs, at most one weather row per station-hour.

    Readings are limited to the features' date range before averaging; the features are
    checkpointed because they are read for that range and for the join.
    """
    ensure_checkpoint_dir(features.sparkSession)
    features = features.checkpoint()
    dates = demand.feature_date_bounds(features).first()
    if dates["min_ds"] is None:
        readings = readings.limit(0)
    else:
        readings = weather.weather_between(readings, dates["min_ds"], dates["max_ds"])
    return demand.cast_feature_schema(weather.join_hourly_weather(features, weather.weather_hourly_average(readings)))


def run_feature_job(
    spark: SparkSession,
    lines: DataFrame,
    members: DataFrame,
    out_path: str,
    readings: DataFrame | None = None,
    all_members: bool = False,
) -> DataFrame:
    """Build the features, overwrite ``out_path`` with them and return the stored table.

    With weather ``readings`` the table also holds the hour's weather. Files missing time columns are counted in the log and written to ``<out_path>_skipped_files``.
    """
    return store_build(spark, build_features(lines, members, all_members), out_path, readings)


def store_build(spark: SparkSession, build: FeatureBuild, out_path: str, readings: DataFrame | None = None) -> DataFrame:
    """Write the features to ``out_path``, report the files that couldn't be read, and return the stored table."""
    report_skipped_files(spark, build.skipped_files, f"{out_path}_skipped_files")
    features = build.features if readings is None else with_weather(build.features, readings)
    feature_store.write_features(features, out_path)
    return feature_store.scan_features(spark, out_path)


def run_archive_job(spark: SparkSession, folder: str, out_path: str) -> DataFrame:
    """Build and store the feature table from a folder of ZIP archives, one chosen trip file of each.

    The chosen members are inflated once and kept as lines beside the table, in
    ``<out_path>_lines``. Archives without a CSV member are listed in ``<out_path>_skipped_archives``.
    """
    chosen = select_zip_member(list_archive_members(spark, folder))
    chosen.write.mode("overwrite").parquet(f"{out_path}_chosen")
    chosen = spark.read.parquet(f"{out_path}_chosen")
    skipped = chosen.filter("error is not null").select("archive_path", "error")
    report_skipped_files(spark, skipped, f"{out_path}_skipped_archives", "archives without a CSV member")
    read_archive_lines(chosen).write.mode("overwrite").parquet(f"{out_path}_lines")
    lines = spark.read.parquet(f"{out_path}_lines")
    return store_build(spark, features_of_files(lines, read_headers(lines)), out_path)


def run_file_job(spark: SparkSession, folder: str, out_path: str) -> DataFrame:
    """Build and store the feature table from a folder of plain and gzipped trip files."""
    read_trip_files(spark, folder).write.mode("overwrite").parquet(f"{out_path}_lines")
    lines = spark.read.parquet(f"{out_path}_lines")
    return store_build(spark, features_of_files(lines, read_headers(lines)), out_path)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_landed(spark, data_dir, "trip_csv_lines"), read_landed(spark, data_dir, "archive_members")


def landed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of the landed files (lazy, not stored)."""
    return build_features(*_inputs(spark, data_dir)).features


def build_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship job: build and store the hourly station demand feature table, return it."""
    lines, members = _inputs(spark, data_dir)
    return run_feature_job(spark, lines, members, f"{run_folder(spark, 'features')}/features")


def whole_archive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table built from every trip file of each archive, for months that come in parts."""
    lines, members = _inputs(spark, data_dir)
    return run_feature_job(spark, lines, members, f"{run_folder(spark, 'features')}/features", all_members=True)


def full_month_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table built from all plain files and every CSV file of each archive."""
    lines = read_landed(spark, data_dir, "trip_csv_lines")
    build = features_of_files(lines, full_month_files(lines))
    return store_build(spark, build, f"{run_folder(spark, 'features')}/features")
