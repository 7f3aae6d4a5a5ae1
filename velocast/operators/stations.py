"""Finding the keys that different trip file layouts give the same station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.functions.csv_text import is_decimal_text, station_text
from velocast.operators.components import connected_components
from velocast.operators.normalize import materialized_headers, resolved_files
from velocast.sources.trip_files import data_lines, header_position, read_headers
from velocast.session import ensure_checkpoint_dir

# Header names of the start coordinates, compared ignoring case; the first pair present is read.
COORDINATE_NAMES = [("start_lat", "start_lng"), ("start station latitude", "start station longitude")]


def _cut(number: Column) -> Column:
    """A decimal number's text cut to three decimals, the same for every way to write it."""
    whole = F.regexp_replace(F.regexp_extract(number, r"^[+-]?0*(\d*)", 1), "^$", "0")
    decimals = F.rpad(F.substring(F.regexp_extract(number, r"\.(\d*)", 1), 1, 3), 3, "0")
    size = F.concat(whole, F.lit("."), decimals)
    return F.when(number.startswith("-") & (size != "0.000"), F.concat(F.lit("-"), size)).otherwise(size)


def station_places(lines: DataFrame) -> DataFrame:
    """Distinct ``station_key`` and ``place`` (start name and coordinates) over all trip files that hold them."""
    headers = resolved_files(read_headers(lines)).filter("start_id_pos is not null and start_name_pos is not null")
    lower = F.transform("header", lambda h: F.lower(h))
    pairs = [F.struct(header_position(lower, a).alias("lat"), header_position(lower, b).alias("lng")) for a, b in COORDINATE_NAMES]
    present = F.coalesce(*(F.when(p["lat"].isNotNull() & p["lng"].isNotNull(), p) for p in pairs))
    files = materialized_headers(headers.withColumn("coordinates", present).filter("coordinates is not null"))
    value = lambda position: F.try_element_at("fields", position)
    named = data_lines(lines, files).select(
        station_text(value(F.col("start_id_pos"))).alias("station_key"),
        value(F.col("start_name_pos")).alias("name"),
        value(F.col("coordinates.lat")).alias("lat"),
        value(F.col("coordinates.lng")).alias("lng"),
    )
    known = named.filter(F.col("station_key").isNotNull() & F.col("name").isNotNull() & is_decimal_text(F.col("lat")) & is_decimal_text(F.col("lng")))
    return known.select("station_key", F.struct("name", _cut(F.col("lat")).alias("lat"), _cut(F.col("lng")).alias("lng")).alias("place")).distinct()


def station_crosswalk(places: DataFrame) -> DataFrame:
    """One row per ``station_key``: ``station_id``, the least key of its station, and ``n_keys``, how many it has.

    Keys seen at the same place are one station, also through a chain of places.
    """
    ensure_checkpoint_dir(places.sparkSession)
    places = places.checkpoint()
    least = places.groupBy("place").agg(F.min("station_key").alias("first_key"))
    found = connected_components(places.join(least, "place"), "station_key", "first_key")
    keys = places.select("station_key").distinct().join(found, F.col("station_key") == F.col("node"), "left")
    keys = keys.select("station_key", F.coalesce("component", "station_key").alias("station_id"))
    sizes = keys.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_keys"))
    return keys.join(sizes, "station_id").select("station_key", "station_id", "n_keys")
