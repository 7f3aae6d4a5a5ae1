"""Station-status snapshots: validation, month partitions and per-station views.

A snapshot is one whole feed response, ``{"data": {"stations": [...]}}``. The
stored table keeps the raw text; per-station rows are parsed on read with the
JVM JSON parser into a typed array and exploded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocast.functions.json_text import allow_repeated_keys, is_valid_json
from velocast.functions.times import instant_literal, utc_hour, utc_month_text
from velocast.operators.joins import join_checked

STATION_ENTRY = (
    "array<struct<station_id string, num_bikes_available int, num_ebikes_available int, "
    "num_docks_available int, is_renting int, is_returning int, last_reported bigint>>"
)
STATIONS_PATH = "$.data.stations"


def snapshot_checks(snapshots: DataFrame) -> DataFrame:
    """Adds ``reason``: ``null_json_doc``, ``invalid_json`` or null for a storable row."""
    allow_repeated_keys(snapshots.sparkSession)
    doc = F.col("json_doc")
    reason = F.when(doc.isNull(), F.lit("null_json_doc")).when(~is_valid_json(doc), F.lit("invalid_json"))
    return snapshots.withColumn("reason", reason)


def accepted_snapshots(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNull()).select("ts", "json_doc")


def rejected_snapshots(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNotNull()).select("ts", "json_doc", "reason")


def with_month(snapshots: DataFrame) -> DataFrame:
    """Adds month = yyyy-MM of ts in UTC."""
    return snapshots.withColumn("month", utc_month_text(F.col("ts")))


def month_range_check(snapshots: DataFrame, first_month: str = "2025-06", last_month: str = "2025-08") -> DataFrame:
    """Adds month and ``in_range`` for half-open monthly partitions from first to last month."""
    months = with_month(snapshots)
    return months.withColumn("in_range", F.col("month").between(first_month, last_month))


def snapshots_in_range(stored: DataFrame, lo: dt.datetime, hi: dt.datetime, n: int = 10) -> DataFrame:
    """Snapshots with lo <= ts < hi whose rank (1 + number of later rows) is at most n.

    Rows tied with the n-th are all returned. Only distinct timestamps are
    ranked: at most n of them can qualify, so the rank table is bounded by n
    and broadcast back to the rows.
    """
    lo_ts, hi_ts = instant_literal(lo), instant_literal(hi)
    rows = stored.filter((F.col("ts") >= lo_ts) & (F.col("ts") < hi_ts))
    top = rows.groupBy("ts").agg(F.count(F.lit(1)).alias("_n")).orderBy(F.col("ts").desc()).limit(n)
    ranked = top.withColumn(
        "rank",
        (
            F.coalesce(
                F.sum("_n").over(Window.orderBy(F.col("ts").desc()).rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            )
            + 1
        ).cast("int"),
    ).filter(F.col("rank") <= n)
    ranked = ranked.select(F.col("ts").alias("r_ts"), "rank")
    joined = join_checked(rows, ranked, rows["ts"] == ranked["r_ts"], "inner", max_rows=max(n, 1))
    return joined.select("rank", "ts", "json_doc")


def flatten_station_status(stored: DataFrame) -> DataFrame:
    """One row per element of data.stations in every stored snapshot."""
    allow_repeated_keys(stored.sparkSession)
    stations = F.try_variant_get(F.try_parse_json(F.col("json_doc")), STATIONS_PATH, STATION_ENTRY)
    exploded = stored.select(F.col("ts").alias("snapshot_ts"), F.explode(stations).alias("s"))
    return exploded.select(
        "snapshot_ts",
        F.col("s.station_id").alias("station_id"),
        F.col("s.num_bikes_available").alias("num_bikes_available"),
        F.col("s.num_ebikes_available").alias("num_ebikes_available"),
        F.col("s.num_docks_available").alias("num_docks_available"),
        F.col("s.is_renting").alias("is_renting"),
        F.col("s.is_returning").alias("is_returning"),
        F.timestamp_seconds(F.col("s.last_reported")).alias("last_reported"),
    )


def snapshot_station_lookup(stored: DataFrame, station: str) -> DataFrame:
    """Every stored entry of one station.

    Documents are pre-filtered on the station text, so most are never parsed; those
    with a backslash may write the id with escapes and are always parsed.
    """
    text = F.col("json_doc")
    flat = flatten_station_status(stored.filter(text.contains(station) | text.contains("\\"))).filter(F.col("station_id") == station)
    return flat.select("snapshot_ts", "station_id", "num_bikes_available", "num_docks_available", "last_reported")


def latest_station_status(flat: DataFrame) -> DataFrame:
    """Per station, its entry in the newest snapshot that lists it.

    Ties go to the larger last_reported, then the larger num_bikes_available
    (nulls last). ``max_by`` combines map-side, so the hub station in every
    snapshot costs one partial row per task.
    """
    entry = F.struct("snapshot_ts", "num_bikes_available", "num_docks_available", "last_reported")
    order = F.struct(
        "snapshot_ts",
        "last_reported",
        F.col("num_bikes_available").isNotNull(),
        "num_bikes_available",
    )
    return (
        flat.groupBy("station_id")
        .agg(F.max_by(entry, order).alias("e"))
        .select("station_id", "e.snapshot_ts", "e.num_bikes_available", "e.num_docks_available", "e.last_reported")
    )


def without_retries(stored: DataFrame) -> DataFrame:
    """Stored snapshots with each document once, at its first time: a retried poll repeats the whole document."""
    return stored.groupBy("json_doc").agg(F.min("ts").alias("ts")).select("ts", "json_doc")


def snapshot_availability_hourly(stored: DataFrame) -> DataFrame:
    """Per station and UTC hour of the snapshot: mean and least bikes, mean docks.

    Retried polls count once. Every other poll counts, also of an idle station,
    whose entries do not change from poll to poll.
    """
    flat = flatten_station_status(without_retries(stored))
    entries = flat.withColumn("hour_ts", utc_hour(F.col("snapshot_ts")))
    return entries.groupBy("station_id", "hour_ts").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.avg("num_bikes_available").alias("avg_bikes_available"),
        F.min("num_bikes_available").alias("min_bikes_available"),
        F.avg("num_docks_available").alias("avg_docks_available"),
    )
