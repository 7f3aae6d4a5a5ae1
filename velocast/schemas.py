"""Schemas of landed tables and of the tables the jobs produce."""

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TRIPS_RAW = _struct(
    ("ride_id", LongType()),
    ("started_at", TimestampType()),
    ("ended_at", TimestampType()),
    ("start_station_id", IntegerType()),
    ("end_station_id", IntegerType()),
    ("member_type", StringType()),
)
TRIP_COLUMNS = [f.name for f in TRIPS_RAW.fields]

TRIP_CSV_LINES = _struct(
    ("source_path", StringType()),
    ("member_name", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
)

ARCHIVE_MEMBERS = _struct(
    ("archive_path", StringType()),
    ("member_name", StringType()),
    ("compressed_bytes", LongType()),
    ("uncompressed_bytes", LongType()),
    ("modified_at", TimestampType()),
)

STATION_STATUS_RAW = _struct(("ts", TimestampType()), ("json_doc", StringType()))

WEATHER_DATA = _struct(
    ("timestamp", TimestampNTZType()),
    ("temperature_f", DoubleType()),
    ("precipitation_probability", DoubleType()),
    ("wind_speed_mph", DoubleType()),
)
WEATHER_MEASURES = ["temperature_f", "precipitation_probability", "wind_speed_mph"]

PREDICT_REQUESTS = _struct(
    ("request_id", LongType()),
    ("received_at", TimestampType()),
    ("station_id", LongType()),
    ("timestamp", StringType()),
)

RUN_METRICS = _struct(
    ("run_id", LongType()),
    ("written_at", TimestampType()),
    ("model_uri", StringType()),
    ("metrics_json", StringType()),
)

LANDING_SCHEMAS = {
    "trips_raw": TRIPS_RAW,
    "trip_csv_lines": TRIP_CSV_LINES,
    "archive_members": ARCHIVE_MEMBERS,
    "station_status_raw": STATION_STATUS_RAW,
    "weather_data": WEATHER_DATA,
    "predict_requests": PREDICT_REQUESTS,
    "run_metrics": RUN_METRICS,
}

# Hourly station demand features, in their fixed order and final narrow types.
FEATURES = _struct(
    ("start_station_id", StringType()),
    ("ds", StringType()),
    ("hour", ShortType()),
    ("trips", IntegerType()),
    ("avg_duration_min", FloatType()),
    ("day_of_week", ByteType()),
    ("is_weekend", ByteType()),
    ("prev_hour_trips", FloatType()),
    ("prev_day_trips", FloatType()),
    ("prev_week_trips", FloatType()),
)
FEATURE_COLUMNS = [f.name for f in FEATURES.fields]
FEATURE_KEY = ["start_station_id", "ds", "hour"]
LAG_COLUMNS = ["prev_hour_trips", "prev_day_trips", "prev_week_trips"]
WEATHER_FEATURES = _struct(*[(name, FloatType()) for name in WEATHER_MEASURES])

# Columns a feature table must have to be read or trained on.
REQUIRED_FEATURE_COLUMNS = ["trips", "ds", "hour", "start_station_id"]

HOURLY_STATION_STATS = _struct(
    ("start_station_id", IntegerType()),
    ("hour_ts", TimestampType()),
    ("trips", LongType()),
    ("avg_duration", DoubleType()),
    ("member_types", LongType()),
)

RUN_HISTORY = _struct(
    ("run_id", LongType()),
    ("written_at", TimestampType()),
    ("model_uri", StringType()),
    ("rmse", DoubleType()),
    ("mae", DoubleType()),
    ("r2", DoubleType()),
    ("cv_rmse_mean", DoubleType()),
    ("cv_rmse_std", DoubleType()),
    ("feature_importance", MapType(StringType(), DoubleType())),
    ("trained_at", StringType()),
    ("parse_ok", BooleanType()),
)


def with_field(schema: StructType, name: str, dtype) -> StructType:
    """A copy of ``schema`` with one more nullable field (the original is not changed)."""
    from pyspark.sql.types import _parse_datatype_string

    if isinstance(dtype, str):
        dtype = _parse_datatype_string(dtype)
    return StructType(list(schema.fields) + [StructField(name, dtype, True)])
