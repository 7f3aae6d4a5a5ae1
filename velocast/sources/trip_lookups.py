"""Copies of the trips laid out for finding them by station or rider class and time.

The table holds every trip once for each lookup, partitioned by lookup and UTC day. Within
a day rows are dealt to files by key and sorted by it, so a search opens the days it asks
for and, in them, only the files and row groups whose key range fits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.functions.times import instant_literal, utc_date
from velocast.schemas import TRIP_COLUMNS, TRIPS_RAW, with_field

# Each lookup's key and time column.
LOOKUPS = {
    "start": ("start_station_id", "started_at"),
    "end": ("end_station_id", "ended_at"),
    "member": ("member_type", "started_at"),
}


def write_trip_lookups(trips: DataFrame, path: str) -> None:
    """Append trips to the lookup table; a trip without a lookup's key or time can't be found by it and is left out there."""
    copies = None
    for lookup, (key, time) in LOOKUPS.items():
        found = trips.filter(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
            *TRIP_COLUMNS, F.col(key).cast("string").alias("lookup_key"), F.col(time).alias("at"), F.lit(lookup).alias("lookup"), utc_date(F.col(time)).alias("day")
        )
        copies = found if copies is None else copies.unionByName(found)
    order = ["lookup", "day", "lookup_key", "at"]  # with the time last, a busy station's day can take several files
    dealt = copies.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt.drop("at").write.mode("append").partitionBy("lookup", "day").parquet(path)


def find_trips(spark: SparkSession, path: str, lookup: str, key: int | str, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Trips of one key whose time lies in [lo, hi), with the ``lookup`` that found them."""
    schema = TRIPS_RAW
    for name, kind in (("lookup_key", "string"), ("lookup", "string"), ("day", "date")):
        schema = with_field(schema, name, kind)
    time, start, end = F.col(LOOKUPS[lookup][1]), instant_literal(lo), instant_literal(hi)
    days = F.col("day").between(utc_date(start), utc_date(end))
    own = (F.col("lookup") == lookup) & days & (F.col("lookup_key") == str(key)) & (time >= start) & (time < end)
    return spark.read.schema(schema).parquet(path).filter(own).select("lookup", *TRIP_COLUMNS)
