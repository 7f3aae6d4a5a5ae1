"""Keeping the stored hourly station rollup current from a stream of raw trip rows.

The stream's state holds, for every ride id, whether all its rows so far are equal and
the hours in which they start. Each micro-batch stores the rides that it touched by UTC
start day and computes their hours again from the rides of those days alone, so what a
batch reads doesn't grow with the history. A ride counts when all its rows are equal
and valid; a conflicting row takes it back however late it arrives, and rows may come
in any order of start times. A repeated batch replaces its own rides and then finds
nothing to change in the rollup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from velocast.functions.times import utc_date, utc_hour
from velocast.operators.quality import within_rules
from velocast.schemas import TRIP_COLUMNS, TRIPS_RAW
from velocast.session import ensure_checkpoint_dir
from velocast.sources.trip_store import compact_rollup, refresh_hours
from velocast.streaming.files import run_available

RIDES_SCHEMA = StructType(
    [
        StructField("ride_id", TRIPS_RAW["ride_id"].dataType),
        StructField("trip", StructType([TRIPS_RAW[c] for c in TRIP_COLUMNS[1:]])),
        StructField("start_date", DateType()),
        StructField("batch_id", LongType()),
    ]
)


def ride_versions(trips_stream: DataFrame) -> DataFrame:
    """Per ride id: its row (``trip``, null once two rows differ) and the ``hours`` in which its rows start."""
    row = F.struct(*TRIP_COLUMNS[1:])
    rides = trips_stream.groupBy("ride_id").agg(
        F.min(row).alias("least"), F.max(row).alias("most"), F.collect_set(utc_hour(F.col("started_at"))).alias("hours")
    )
    return rides.select("ride_id", F.when(F.col("least").eqNullSafe(F.col("most")), F.col("least")).alias("trip"), "hours")


def read_rides(spark: SparkSession, rides_path: str, dates: list) -> DataFrame:
    """The rides without conflicts that start on the given days; their newest stored version counts."""
    stored = spark.read.schema(RIDES_SCHEMA).parquet(rides_path).filter(F.col("start_date").isin(dates))
    newest = stored.groupBy("ride_id").agg(F.max_by("trip", "batch_id").alias("trip"))
    return newest.filter("trip is not null").select("ride_id", "trip.*")


def hourly_batch(rides_path: str, rollup_path: str):
    """The ``foreachBatch`` function: store the rides of the batch, then refresh their hours."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ensure_checkpoint_dir(spark)
        rides = batch.checkpoint()
        hours = rides.select(F.explode("hours").alias("hour_ts")).distinct().checkpoint()
        dates = [r["d"] for r in hours.select(utc_date(F.col("hour_ts")).alias("d")).distinct().collect()]
        if not dates:
            return
        days = F.array_distinct(F.transform("hours", utc_date))
        # Streams run without adaptive execution, which ignores rebalance hints; ranges give each day few files.
        (
            rides.select("ride_id", "trip", F.explode(days).alias("start_date"), F.lit(batch_id).cast("bigint").alias("batch_id"))
            .repartitionByRange("start_date", "ride_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("start_date", "batch_id")
            .parquet(rides_path)
        )
        refresh_hours(spark, within_rules(read_rides(spark, rides_path, dates)), hours, rollup_path)

    return apply


def start_hourly_stats(
    trips_stream: DataFrame, rides_path: str, rollup_path: str, checkpoint_path: str, available_now: bool = True
):
    writer = (
        ride_versions(trips_stream)
        .writeStream.outputMode("update")
        .foreachBatch(hourly_batch(rides_path, rollup_path))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def update_available(trips_stream: DataFrame, rides_path: str, rollup_path: str, checkpoint_path: str) -> None:
    """Take in all trips that have arrived, then merge old versions in the rollup if they outweigh it."""
    run_available(start_hourly_stats(trips_stream, rides_path, rollup_path, checkpoint_path))
    compact_rollup(trips_stream.sparkSession, rollup_path)
