"""Landed tables, read from a folder of Parquet files with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velocast.schemas import LANDING_SCHEMAS


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_landed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one landed table (``trips_raw``, ``trip_csv_lines``, ...) with its declared schema."""
    return spark.read.schema(LANDING_SCHEMAS[table]).parquet(table_path(data_dir, table))
