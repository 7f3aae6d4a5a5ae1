"""The stored trip table and its stored hourly rollup.

The trip table holds one row per ride id, partitioned by the UTC start date
(``start_date``). The rollup is partitioned by the UTC date of its hour
(``hour_date``) and holds versions of station-hours, the newest of which counts: a
refresh reads the trips of the days it is given and adds only what changed. Compaction
writes the newest versions into a new folder, to which readers and refreshes then turn.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.functions.times import utc_date
from velocast.operators.joins import join_checked
from velocast.operators.quality import validate_trips
from velocast.operators.rollups import hourly_station_stats
from velocast.schemas import HOURLY_STATION_STATS, TRIP_COLUMNS, TRIPS_RAW, with_field
from velocast.session import ensure_checkpoint_dir

QUARANTINE_SUFFIX = "_quarantine"
# One row for each compaction of a rollup; the greatest number names the folder in use.
COMPACTIONS_SUFFIX = "_compactions"


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def _stored_schema():
    return with_field(TRIPS_RAW, "start_date", "date")


def read_trip_table(spark: SparkSession, path: str) -> DataFrame:
    stored = read_if_exists(spark, path, _stored_schema())
    if stored is None:
        return spark.createDataFrame([], _stored_schema())
    return stored


@dataclass
class LoadResult:
    inserted: int
    quarantined: int
    touched_dates: list[dt.date]


def load_trips(spark: SparkSession, batch: DataFrame, table_path: str) -> LoadResult:
    """Load a batch of raw trips into the stored table keyed by ride id.

    Valid distinct rows (see ``validate_trips``) whose ride id is new are
    appended. A valid row whose ride id is stored with identical values is
    skipped; with other values it is quarantined as ``ride_id_exists`` and the
    stored row kept. Rejected rows go to ``<table_path>_quarantine`` with their
    reasons. Loading the same batch again adds nothing to either table.

    Only stored rows with a ride id of the batch are compared; the ids of a small
    batch are broadcast, so the stored table is not shuffled.
    """
    ensure_checkpoint_dir(spark)
    checked = validate_trips(batch)
    stored = read_trip_table(spark, table_path).select(*[F.col(c).alias(f"s_{c}") for c in TRIP_COLUMNS])
    batch_ids = batch.select("ride_id").distinct()
    stored = join_checked(stored, batch_ids, F.col("s_ride_id") == F.col("ride_id"), "left_semi")
    same = F.lit(True)
    for c in TRIP_COLUMNS[1:]:
        same = same & F.col(c).eqNullSafe(F.col(f"s_{c}"))
    decided = (
        checked.join(stored, checked["ride_id"] == stored["s_ride_id"], "left")
        .withColumn(
            "status",
            F.when(~F.col("valid"), F.lit("rejected"))
            .when(F.col("s_ride_id").isNull(), F.lit("insert"))
            .when(same, F.lit("stored"))
            .otherwise(F.lit("conflict")),
        )
        .select(*TRIP_COLUMNS, "copies", "reasons", "status")
        .checkpoint(eager=True)
    )
    inserts = decided.filter(F.col("status") == "insert").select(*TRIP_COLUMNS)
    inserts = inserts.withColumn("start_date", utc_date(F.col("started_at")))
    # Cluster rows by day for few files per partition; adaptive execution splits a skewed day.
    inserts.hint("rebalance", "start_date").write.mode("append").partitionBy("start_date").parquet(table_path)
    quarantine = decided.filter(F.col("status").isin("rejected", "conflict")).select(
        *TRIP_COLUMNS,
        "copies",
        F.when(F.col("status") == "conflict", F.array(F.lit("ride_id_exists")))
        .otherwise(F.col("reasons"))
        .alias("reasons"),
    )
    held = read_if_exists(spark, table_path + QUARANTINE_SUFFIX, quarantine.schema)
    if held is not None:
        new, old = quarantine.alias("new"), held.alias("old")
        repeated = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in quarantine.columns]
        quarantine = new.join(old, repeated, "left_anti")
    quarantine.write.mode("append").parquet(table_path + QUARANTINE_SUFFIX)
    counts = {r["status"]: r["n"] for r in decided.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    touched = [r["start_date"] for r in inserts.select("start_date").distinct().collect()]
    return LoadResult(
        inserted=counts.get("insert", 0),
        quarantined=counts.get("rejected", 0) + counts.get("conflict", 0),
        touched_dates=sorted(touched),
    )


def read_quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path + QUARANTINE_SUFFIX)


def _rollup_schema():
    return with_field(with_field(HOURLY_STATION_STATS, "version", "bigint"), "hour_date", "date")


def _compactions(spark: SparkSession, path: str) -> int:
    done = read_if_exists(spark, path + COMPACTIONS_SUFFIX, "number int")
    return 0 if done is None else done.agg(F.max("number")).first()[0] or 0


def _rollup_folder(path: str, compactions: int) -> str:
    return f"{path}_{compactions}" if compactions else path


def compact_rollup(spark: SparkSession, path: str, most_versions: float = 2.0) -> bool:
    """Write the newest versions of a stored rollup into a new folder and turn readers to it.

    Does nothing while there are at most ``most_versions`` stored rows for each
    station-hour. Readers that have begun keep the former folder, which is left for
    the storage's own retention rules to remove. Must not run beside a refresh.
    """
    number = _compactions(spark, path)
    stored = read_if_exists(spark, _rollup_folder(path, number), _rollup_schema())
    if stored is None:
        return False
    newest = _newest_rollup(spark, path)
    if stored.count() <= most_versions * newest.count():
        return False
    live = newest.filter("trips > 0").hint("rebalance", "hour_date")
    live.write.mode("overwrite").partitionBy("hour_date").parquet(_rollup_folder(path, number + 1))
    spark.range(1).select(F.lit(number + 1).alias("number")).write.mode("append").parquet(path + COMPACTIONS_SUFFIX)
    return True


def _newest_rollup(spark: SparkSession, path: str) -> DataFrame:
    """The newest stored version of every station-hour, those without trips included."""
    stored = read_if_exists(spark, _rollup_folder(path, _compactions(spark, path)), _rollup_schema())
    if stored is None:
        return spark.createDataFrame([], _rollup_schema())
    newest = F.max_by(F.struct("trips", "avg_duration", "member_types", "version"), "version").alias("newest")
    rows = stored.groupBy("hour_date", "start_station_id", "hour_ts").agg(newest)
    return rows.select("start_station_id", "hour_ts", "newest.*", "hour_date")


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    """The current hourly rollup."""
    return _newest_rollup(spark, path).filter("trips > 0").select(*HOURLY_STATION_STATS.fieldNames())


def store_changes(fresh: DataFrame, stored: DataFrame, rollup_path: str) -> list[dt.date]:
    """Append the station-hours of ``fresh`` that differ from ``stored`` as new versions.

    Both cover the same hours, ``stored`` being the newest versions at ``rollup_path``.
    A station-hour that lost its last trip gets a version with zero trips. No stored
    file is replaced, so running readers go on. Returns the dates of the changes.
    """
    ensure_checkpoint_dir(fresh.sparkSession)
    key = ["start_station_id", "hour_ts"]
    now, before = fresh.alias("now"), stored.alias("before")
    differs = ~F.coalesce("now.trips", F.lit(0)).eqNullSafe(F.coalesce("before.trips", F.lit(0)))
    for c in ("avg_duration", "member_types"):
        differs = differs | ~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}"))
    changes = (
        now.join(before, [F.col(f"now.{k}") == F.col(f"before.{k}") for k in key], "full_outer")
        .filter(differs)
        .select(
            *[F.coalesce(f"now.{k}", f"before.{k}").alias(k) for k in key],
            F.coalesce("now.trips", F.lit(0)).cast("long").alias("trips"),
            "now.avg_duration",
            "now.member_types",
            (F.coalesce("before.version", F.lit(0)) + 1).cast("long").alias("version"),
        )
        .withColumn("hour_date", utc_date(F.col("hour_ts")))
        .checkpoint()
    )
    changed_dates = sorted(r["hour_date"] for r in changes.select("hour_date").distinct().collect())
    if changed_dates:
        folder = _rollup_folder(rollup_path, _compactions(fresh.sparkSession, rollup_path))
        # By ranges, since refreshes within a stream run without adaptive execution and ignore rebalance hints.
        spread = changes.repartitionByRange("hour_date", "start_station_id", "hour_ts")
        spread.write.mode("append").partitionBy("hour_date").parquet(folder)
    return changed_dates


def refresh_hourly_stats(
    spark: SparkSession,
    table_path: str,
    rollup_path: str,
    dates: list[dt.date] | None = None,
) -> list[dt.date]:
    """Bring the stored rollup in line with the stored trip table.

    Recomputes the rollup of the given start dates (all dates when None) and
    writes only the station-hours that differ. Returns the dates of the changes;
    a repeated refresh writes nothing.
    """
    trips = read_trip_table(spark, table_path)
    stored = _newest_rollup(spark, rollup_path)
    if dates is not None:
        trips = trips.filter(F.col("start_date").isin(dates))
        stored = stored.filter(F.col("hour_date").isin(dates))
    return store_changes(hourly_station_stats(trips.drop("start_date")), stored, rollup_path)


def refresh_hours(spark: SparkSession, trips: DataFrame, hours: DataFrame, rollup_path: str) -> list[dt.date]:
    """Bring the given ``hours`` (column ``hour_ts``) of the stored rollup in line with ``trips``.

    ``trips`` are valid trips and must hold all those that started in these hours.
    """
    fresh = join_checked(hourly_station_stats(trips), hours, "hour_ts", "left_semi")
    dates = [r["d"] for r in hours.select(utc_date(F.col("hour_ts")).alias("d")).distinct().collect()]
    stored = _newest_rollup(spark, rollup_path).filter(F.col("hour_date").isin(dates))
    return store_changes(fresh, join_checked(stored, hours, "hour_ts", "left_semi"), rollup_path)
