"""Writing and reading the hourly feature table as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from velocast.schemas import FEATURE_KEY, FEATURES, REQUIRED_FEATURE_COLUMNS, WEATHER_FEATURES


class MissingColumnsError(ValueError):
    """A table lacks columns a job requires."""

    def __init__(self, missing: list[str]):
        super().__init__(f"missing required columns: {', '.join(missing)}")
        self.missing = missing


def require_columns(columns: list[str], required: list[str] = REQUIRED_FEATURE_COLUMNS) -> None:
    missing = [c for c in required if c not in columns]
    if missing:
        raise MissingColumnsError(missing)


def write_features(features: DataFrame, path: str) -> None:
    """Replace whatever ``path`` holds with the feature rows (no index column).

    Rows are clustered by station and time within each file so Parquet row-group
    statistics prune station and date lookups.
    """
    features.sortWithinPartitions(*FEATURE_KEY).write.mode("overwrite").parquet(path)


def feature_schema(file_schema: StructType) -> StructType:
    """The fixed schema for a stored feature table: base columns plus weather if stored."""
    names = set(file_schema.fieldNames())
    fields = list(FEATURES.fields) + [f for f in WEATHER_FEATURES.fields if f.name in names]
    return StructType(fields)


def scan_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored feature table with its fixed schema (no type inference).

    Fails with ``MissingColumnsError`` naming any of trips, ds, hour and
    start_station_id that the files lack.
    """
    file_schema = spark.read.parquet(path).schema
    require_columns(file_schema.fieldNames())
    return spark.read.schema(feature_schema(file_schema)).parquet(path)
