"""Reading the weather table for a date range with bound parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

# The range query: whole days from lo through hi, bound as parameters.
WEATHER_RANGE_STATEMENT = """
SELECT timestamp, temperature_f, precipitation_probability, wind_speed_mph
FROM {weather}
WHERE timestamp >= CAST(:lo AS TIMESTAMP_NTZ)
  AND timestamp < CAST(:hi AS TIMESTAMP_NTZ) + INTERVAL 1 DAY
"""


def read_weather_range(spark: SparkSession, weather: DataFrame, lo: str | dt.date, hi: str | dt.date) -> DataFrame:
    """Readings from ``lo`` 00:00 through the whole of ``hi`` (wall clock), bound as SQL parameters.

    ``weather`` may be any DataFrame (a Parquet table, or ``spark.read.jdbc``
    from a database); Catalyst pushes the bound range into the scan.
    """
    return spark.sql(
        WEATHER_RANGE_STATEMENT,
        args={"lo": str(lo), "hi": str(hi)},
        weather=weather,
    )


def read_weather_jdbc(
    spark: SparkSession, url: str, table: str, lo: str | dt.date, hi: str | dt.date, properties: dict | None = None
) -> DataFrame:
    """The same range read from a database table through JDBC (the filter is pushed to the database)."""
    source = spark.read.jdbc(url, table, properties=properties or {})
    return read_weather_range(spark, source, lo, hi)
