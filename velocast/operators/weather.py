"""Weather readings keyed by date and hour, and their join to the feature table.

Weather is one reading per hour for a whole region, so its size grows with the
calendar, not with trips; it is joined to station-hours with a size-checked
broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.functions.times import wall_clock_literal
from velocast.operators.joins import join_checked
from velocast.schemas import WEATHER_MEASURES


def _as_date(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def weather_between(weather: DataFrame, lo: dt.date | str, hi: dt.date | str) -> DataFrame:
    """Readings from ``lo`` 00:00 up to, not including, the day after ``hi`` (wall clock)."""
    lo_ts = wall_clock_literal(dt.datetime.combine(_as_date(lo), dt.time()))
    end_ts = wall_clock_literal(dt.datetime.combine(_as_date(hi) + dt.timedelta(days=1), dt.time()))
    ts = F.col("timestamp")
    return weather.filter((ts >= lo_ts) & (ts < end_ts))


def weather_in_range(weather: DataFrame, lo: dt.date | str | None, hi: dt.date | str | None) -> DataFrame:
    """Readings within [lo, hi] keyed by ds (date) and hour; repeated readings stay repeated."""
    if lo is None or hi is None:
        weather = weather.limit(0)
    else:
        weather = weather_between(weather, lo, hi)
    return weather.select(
        F.to_date("timestamp").alias("ds"),
        F.hour("timestamp").alias("hour"),
        *WEATHER_MEASURES,
    )


def join_weather(features: DataFrame, weather_keyed: DataFrame) -> DataFrame:
    """Left join of station-hours with the hour's readings; measures as FLOAT.

    A station-hour without a reading keeps one row with null weather; with two
    readings it gets two rows.
    """
    keyed = weather_keyed.select(
        F.col("ds").alias("w_ds"),
        F.col("hour").alias("w_hour"),
        *[F.col(m).cast("float").alias(m) for m in WEATHER_MEASURES],
    )
    cond = (F.to_date(F.col("ds")) == F.col("w_ds")) & (F.col("hour") == F.col("w_hour"))
    return join_checked(features, keyed, cond, "left").drop("w_ds", "w_hour")


def weather_hourly_average(weather: DataFrame) -> DataFrame:
    """One row per (date, hour) with readings: mean of each measure and distinct readings."""
    return (
        weather.distinct()
        .groupBy(F.to_date("timestamp").alias("ds"), F.hour("timestamp").alias("hour"))
        .agg(*[F.avg(m).alias(m) for m in WEATHER_MEASURES], F.count(F.lit(1)).alias("n_readings"))
    )


def join_hourly_weather(features: DataFrame, hourly: DataFrame) -> DataFrame:
    """Left join of station-hours with one averaged weather row per (date, hour); no fan-out."""
    keyed = hourly.select(
        F.col("ds").alias("w_ds"),
        F.col("hour").alias("w_hour"),
        *[F.col(m).cast("float").alias(m) for m in WEATHER_MEASURES],
    )
    cond = (F.to_date(F.col("ds")) == F.col("w_ds")) & (F.col("hour") == F.col("w_hour"))
    return join_checked(features, keyed, cond, "left").drop("w_ds", "w_hour")
