"""Hourly station demand: buckets, counts, calendar fields and lags.

The feature table is a sparse hourly series per station: one row per station,
date and hour with at least one trip. The lag windows partition by station and
order by (ds, hour); a station has at most one row per clock hour, so a window
partition is bounded by the hours in the data, not by the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocast.functions.times import day_text, weekday_monday0
from velocast.operators.ordering import number_rows
from velocast.schemas import FEATURE_KEY, FEATURES, LAG_COLUMNS, WEATHER_FEATURES

# Row lags of the hourly features: 1, 24 and 168 observed station-hours earlier.
ROW_LAGS = {"prev_hour_trips": 1, "prev_day_trips": 24, "prev_week_trips": 168}
# Clock lags, in hours.
CLOCK_LAGS = {"lag_1h": 1, "lag_24h": 24, "lag_168h": 168}


def date_hour_bucket(trips: DataFrame) -> DataFrame:
    """Adds ds (yyyy-MM-dd) and hour (0-23) of each trip's wall-clock start."""
    return trips.withColumn("ds", day_text(F.col("started_at"))).withColumn(
        "hour", F.hour("started_at").cast("smallint")
    )


def hourly_demand(trips: DataFrame) -> DataFrame:
    """Trips and mean ride minutes per (start_station_id, ds, hour) with at least one trip."""
    return (
        date_hour_bucket(trips)
        .groupBy(*FEATURE_KEY)
        .agg(
            F.count(F.lit(1)).cast("int").alias("trips"),
            F.avg("ride_minutes").alias("avg_duration_min"),
        )
    )


def calendar_features(hourly: DataFrame) -> DataFrame:
    """Adds day_of_week (Monday 0) and is_weekend (1 for Saturday and Sunday)."""
    dow = weekday_monday0(F.to_date("ds"))
    return hourly.withColumn("day_of_week", dow.cast("tinyint")).withColumn(
        "is_weekend", (dow >= 5).cast("tinyint")
    )


def _station_order() -> Window:
    return Window.partitionBy("start_station_id").orderBy("ds", "hour")


def row_lags(hourly: DataFrame, lags: dict[str, int] | None = None) -> DataFrame:
    """Adds the trips of the station's row 1, 24 and 168 rows earlier (rows, not clock hours)."""
    w = _station_order()
    out = hourly
    for name, k in (lags or ROW_LAGS).items():
        out = out.withColumn(name, F.lag("trips", k).over(w).cast("float"))
    return out


def _hour_index():
    return F.unix_date(F.to_date("ds")).cast("bigint") * 24 + F.col("hour")


def calendar_lags(hourly: DataFrame, lags: dict[str, int] | None = None) -> DataFrame:
    """Adds the trips exactly k clock hours earlier.

    0 when that hour has no row but lies at or after the station's first row;
    null when it lies before the station's first row.
    """
    out = hourly.withColumn("_h", _hour_index())
    by_station = Window.partitionBy("start_station_id")
    ordered = by_station.orderBy("_h")
    out = out.withColumn("_first", F.min("_h").over(by_station))
    for name, k in (lags or CLOCK_LAGS).items():
        exact = F.first("trips").over(ordered.rangeBetween(-k, -k))
        value = F.when(F.col("_h") - k >= F.col("_first"), F.coalesce(exact, F.lit(0)))
        out = out.withColumn(name, value.cast("float"))
    return out.drop("_h", "_first")


def cast_feature_schema(features: DataFrame) -> DataFrame:
    """Final narrow types in the fixed column order; the lags are always present.

    Columns absent from the input are not added, except the lags (as null) and
    weather measures are kept when present.
    """
    out = features
    for lag in LAG_COLUMNS:
        if lag not in out.columns:
            out = out.withColumn(lag, F.lit(None))
    fields = list(FEATURES.fields) + list(WEATHER_FEATURES.fields)
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields if f.name in out.columns])


def hourly_features(trips: DataFrame) -> DataFrame:
    """Clean trips -> hourly station features with calendar fields and row lags, final types."""
    return cast_feature_schema(row_lags(calendar_features(hourly_demand(trips))))


def ordered_features(features: DataFrame) -> DataFrame:
    """Rows numbered by station text (code-point order), date and hour."""
    return number_rows(features, [F.col(c).asc() for c in FEATURE_KEY])


def feature_date_bounds(features: DataFrame) -> DataFrame:
    """One row: the smallest and largest ds."""
    return features.agg(F.min("ds").alias("min_ds"), F.max("ds").alias("max_ds"))


def distinct_stations(features: DataFrame) -> DataFrame:
    return features.select("start_station_id").distinct()


def dataset_profile(features: DataFrame) -> DataFrame:
    """Row count, column count and exact number of distinct stations."""
    return features.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(features.columns)).cast("int").alias("n_columns"),
        F.count_distinct("start_station_id").alias("n_stations"),
    )
