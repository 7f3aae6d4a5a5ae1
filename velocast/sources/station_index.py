"""The entries of stored snapshots by station, so that one station is found without reading every document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.operators.snapshots import flatten_station_status

BUCKETS = 64
ENTRY = "snapshot_ts timestamp, station_id string, num_bikes_available int, num_docks_available int, last_reported timestamp, bucket int"


def _bucket(station: Column) -> Column:
    return F.pmod(F.xxhash64(station), F.lit(BUCKETS)).cast("int")


def index_stations(snapshots: DataFrame, path: str) -> None:
    """Append the station entries of newly stored snapshots to the index; entries without a station id are left out."""
    entries = flatten_station_status(snapshots).filter("station_id is not null").withColumn("bucket", _bucket(F.col("station_id")))
    columns = [field.split()[0] for field in ENTRY.split(", ")]
    order = ["bucket", "station_id", "snapshot_ts"]
    entries.select(*columns).repartitionByRange(*order).sortWithinPartitions(*order).write.mode("append").partitionBy("bucket").parquet(path)


def station_entries(spark: SparkSession, path: str, station: str) -> DataFrame:
    """Every stored entry of one station; only its bucket of the index is read."""
    stored = spark.read.schema(ENTRY).parquet(path)
    return stored.filter((F.col("bucket") == _bucket(F.lit(station))) & (F.col("station_id") == station)).drop("bucket")
