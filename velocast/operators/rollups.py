"""Hourly and daily rollups of valid trips, trip lookups and table profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocast.functions.times import instant_literal, instant_micros_between, utc_date, utc_hour

MICROS_PER_MINUTE = 60_000_000.0
DAILY_LAGS = {"lag_1d": 1, "lag_2d": 2, "lag_3d": 3, "lag_7d": 7}


def hourly_member_counts(valid: DataFrame) -> DataFrame:
    """Per (station, UTC hour, member type): trips and summed length in microseconds.

    The first level of the hourly rollup; distinct member types are counted from
    it without a distinct aggregate over trips.
    """
    micros = instant_micros_between(F.col("started_at"), F.col("ended_at"))
    return (
        valid.withColumn("hour_ts", utc_hour(F.col("started_at")))
        .groupBy("start_station_id", "hour_ts", "member_type")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(micros).alias("micros"))
    )


def rollup_from_member_counts(counts: DataFrame) -> DataFrame:
    """Per (station, hour): trips, mean minutes and distinct member types (counts above 0)."""
    live = counts.filter(F.col("n") > 0)
    return live.groupBy("start_station_id", "hour_ts").agg(
        F.sum("n").alias("trips"),
        (F.sum("micros") / F.sum("n") / F.lit(MICROS_PER_MINUTE)).alias("avg_duration"),
        F.count(F.lit(1)).alias("member_types"),
    )


def hourly_station_stats(valid: DataFrame) -> DataFrame:
    """The stored hourly rollup of valid trips: trips, avg_duration (minutes), member_types."""
    return rollup_from_member_counts(hourly_member_counts(valid))


def trips_features_view(valid: DataFrame) -> DataFrame:
    """The hourly rollup under the view's column names."""
    return hourly_station_stats(valid).select(
        "start_station_id",
        "hour_ts",
        F.col("trips").alias("trip_count"),
        F.col("avg_duration").alias("avg_duration_minutes"),
        F.col("member_types").alias("unique_member_types"),
    )


def check_rollup_key(rollup: DataFrame) -> DataFrame:
    """(station, hour) keys that occur more than once; a correct rollup gives no rows."""
    return (
        rollup.groupBy("start_station_id", "hour_ts")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )


def daily_demand(valid: DataFrame) -> DataFrame:
    """Rides per start station and UTC calendar day."""
    return (
        valid.withColumn("date", utc_date(F.col("started_at")))
        .groupBy("start_station_id", "date")
        .agg(F.count(F.lit(1)).alias("rides"))
    )


def daily_lags(daily: DataFrame) -> DataFrame:
    """Adds rides 1, 2, 3 and 7 observed days earlier (rows, not calendar days)."""
    w = Window.partitionBy("start_station_id").orderBy("date")
    out = daily
    for name, k in DAILY_LAGS.items():
        out = out.withColumn(name, F.lag("rides", k).over(w).cast("double"))
    return out


def daily_complete_rows(lagged: DataFrame) -> DataFrame:
    """Station-days with all four lags present."""
    return lagged.dropna(subset=list(DAILY_LAGS))


def trips_by_key_and_time(
    trips: DataFrame,
    station: int,
    member: str,
    lo: dt.datetime,
    hi: dt.datetime,
) -> DataFrame:
    """The three indexed lookups in one scan: by start station, end station and member type.

    ``lo``/``hi`` are UTC instants (naive values are read as UTC); a row appears
    once per lookup it matches.
    """
    lo_ts, hi_ts = instant_literal(lo), instant_literal(hi)
    start_hit = (F.col("start_station_id") == station) & (F.col("started_at") >= lo_ts) & (F.col("started_at") < hi_ts)
    end_hit = (F.col("end_station_id") == station) & (F.col("ended_at") >= lo_ts) & (F.col("ended_at") < hi_ts)
    member_hit = (F.col("member_type") == member) & (F.col("started_at") >= lo_ts) & (F.col("started_at") < hi_ts)
    lookups = F.array_compact(
        F.array(
            F.when(start_hit, F.lit("start")),
            F.when(end_hit, F.lit("end")),
            F.when(member_hit, F.lit("member")),
        )
    )
    return (
        trips.filter(start_hit | end_hit | member_hit)
        .select(F.explode(lookups).alias("lookup"), *trips.columns)
    )


def approx_dataset_profile(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ estimates of distinct rides and stations.

    ``rsd=0.01`` keeps the estimate well inside 5% of the exact count.
    """
    return trips.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("ride_id", rsd).cast("double").alias("approx_rides"),
        F.approx_count_distinct("start_station_id", rsd).cast("double").alias("approx_stations"),
    )


def station_flow_balance(valid: DataFrame) -> DataFrame:
    """Per station and UTC hour: trips started, trips ended and the net change in bikes.

    Start and end events are stacked and counted in one aggregation (partial
    aggregation per task, so a hub station does not skew the shuffle).
    """
    events = valid.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("start_station_id").alias("station_id"),
                    utc_hour(F.col("started_at")).alias("hour_ts"),
                    F.lit(1).alias("started"),
                    F.lit(0).alias("ended"),
                ),
                F.struct(
                    F.col("end_station_id").alias("station_id"),
                    utc_hour(F.col("ended_at")).alias("hour_ts"),
                    F.lit(0).alias("started"),
                    F.lit(1).alias("ended"),
                ),
            )
        ).alias("e")
    ).select("e.*")
    counts = events.groupBy("station_id", "hour_ts").agg(
        F.sum("started").cast("bigint").alias("trips_started"), F.sum("ended").cast("bigint").alias("trips_ended")
    )
    return counts.withColumn("net_bikes", F.col("trips_ended") - F.col("trips_started"))
