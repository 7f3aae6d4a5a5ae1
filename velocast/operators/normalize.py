"""Normalizing trip files of any header vintage into clean trips.

Each file is read by its own header (see ``velocast.sources.trip_files``); the
choices the project makes per file (which column is the station key, whether
ride length comes from ``tripduration`` or from the timestamps) are made once
per file in the small file table, and applied to every line through a broadcast
join. The only whole-file fact that needs the data is whether the duration
column is numeric in every line; it is a per-file aggregate with map-side
combining, so a huge file costs one partial result per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.functions.csv_text import is_decimal_text, station_text
from velocast.functions.times import MICROS_PER_MINUTE, parse_trip_time, wall_clock_micros_between
from velocast.operators.joins import join_checked
from velocast.session import ensure_checkpoint_dir
from velocast.sources.trip_files import FILE_KEY, data_lines, landed_files, read_headers, resolve_headers

# Ride length bounds of the feature job, in minutes, both inclusive.
MIN_RIDE_MINUTES = 0.5
MAX_RIDE_MINUTES = 480.0

LINE_KEY = FILE_KEY + ["line_no"]


def _field(role: str) -> Column:
    return F.try_element_at(F.col("fields"), F.col(f"{role}_pos"))


def materialized_headers(headers: DataFrame) -> DataFrame:
    """Checkpoint a header table (one row per file) that several steps read."""
    return _materialized(headers)


def resolved_files(headers: DataFrame) -> DataFrame:
    """Files whose start and end time columns resolve."""
    return resolve_headers(headers).filter(F.col("error").isNull())


def missing_time_columns(headers: DataFrame) -> DataFrame:
    """Report of files skipped because a start or end time column is missing."""
    return resolve_headers(headers).filter(F.col("error").isNotNull()).select(*FILE_KEY, "error")


def parsed_times(data: DataFrame) -> DataFrame:
    """Adds started_at and ended_at (wall clock) parsed from the resolved columns."""
    return data.withColumn("started_at", parse_trip_time(_field("start"))).withColumn(
        "ended_at", parse_trip_time(_field("end"))
    )


def start_station_key(data: DataFrame) -> DataFrame:
    """Adds start_station_id: the id column if the file has one, else the name column, else null."""
    key = F.when(F.col("start_id_pos").isNotNull(), _field("start_id")).otherwise(_field("start_name"))
    return data.withColumn("start_station_id", station_text(key))


def end_station_key(data: DataFrame) -> DataFrame:
    """Adds end_station_id from the end-station id column, with no name fallback."""
    return data.withColumn("end_station_id", station_text(_field("end_id")))


def duration_flags(data: DataFrame) -> DataFrame:
    """Per file: whether every non-null ``tripduration`` value is a decimal number."""
    value = _field("duration")
    return (
        data.groupBy(*FILE_KEY)
        .agg(F.bool_and(value.isNull() | is_decimal_text(value)).alias("duration_numeric"))
    )


def with_duration_choice(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The file table plus ``duration_numeric`` (false when the file has no duration column).

    Only files with a duration column are read for it.
    """
    files = _materialized(files)
    flags = duration_flags(data_lines(lines, files.filter(F.col("duration_pos").isNotNull())))
    flags = _materialized(flags.select(*[F.col(c).alias(f"d_{c}") for c in FILE_KEY], "duration_numeric"))
    cond = (F.col("source_path") == F.col("d_source_path")) & F.col("member_name").eqNullSafe(F.col("d_member_name"))
    joined = join_checked(files, flags, cond, "left").drop("d_source_path", "d_member_name")
    return _materialized(joined.withColumn("duration_numeric", F.coalesce(F.col("duration_numeric"), F.lit(False))))


def _materialized(table: DataFrame) -> DataFrame:
    """Checkpoint a table that is small beside the lines, so that its size check and its
    uses do not each repeat the passes over the line table that produced it."""
    ensure_checkpoint_dir(table.sparkSession)
    return table.checkpoint(eager=True)


def ride_minutes(data: DataFrame) -> DataFrame:
    """Adds ride_minutes and duration_source per the file's choice; needs parsed times."""
    from_duration = _field("duration").try_cast("double") / F.lit(60.0)
    from_times = wall_clock_micros_between(F.col("started_at"), F.col("ended_at")) / F.lit(float(MICROS_PER_MINUTE))
    numeric = F.col("duration_numeric")
    return data.withColumn("ride_minutes", F.when(numeric, from_duration).otherwise(from_times)).withColumn(
        "duration_source", F.when(numeric, F.lit("tripduration")).otherwise(F.lit("timestamps"))
    )


def resolved_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Every kept data line of the resolved files in ``headers``, split into fields."""
    return data_lines(lines, _materialized(resolved_files(headers)))


def prepared_files(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Resolved files of ``headers`` with their duration choice, materialized once."""
    return with_duration_choice(resolved_files(headers), lines)


def trip_lines(lines: DataFrame, headers: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Every kept data line of the resolved files in ``headers`` with all per-line trip fields.

    Columns: file key, line_no, started_at, ended_at, start_station_id,
    end_station_id, ride_minutes, duration_source, vintage. ``files`` may pass
    an already prepared file table.
    """
    files = files if files is not None else prepared_files(lines, headers)
    data = data_lines(lines, files)
    data = ride_minutes(end_station_key(start_station_key(parsed_times(data))))
    return data.select(
        *LINE_KEY,
        "started_at",
        "ended_at",
        "start_station_id",
        "end_station_id",
        "ride_minutes",
        "duration_source",
        F.col("start_alias").alias("vintage"),
    )


def drop_incomplete_trips(trips: DataFrame) -> DataFrame:
    """Keep lines with a start time, a ride length and a start-station key."""
    return trips.filter(
        F.col("started_at").isNotNull() & F.col("ride_minutes").isNotNull() & F.col("start_station_id").isNotNull()
    )


def filter_ride_length(trips: DataFrame, low: float = MIN_RIDE_MINUTES, high: float = MAX_RIDE_MINUTES) -> DataFrame:
    """Keep trips with ``low <= ride_minutes <= high``."""
    return trips.filter(F.col("ride_minutes").between(low, high))


CLEAN_COLUMNS = LINE_KEY + ["started_at", "start_station_id", "ride_minutes"]


def clean_trips(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Clean trips of the files in ``headers``: complete, of sane length, with their vintage."""
    trips = filter_ride_length(drop_incomplete_trips(trip_lines(lines, headers)))
    return trips.select(*CLEAN_COLUMNS, "vintage")


def normalize_trips(lines: DataFrame) -> DataFrame:
    """Clean trips of every file in the line table, every archive member included."""
    return clean_trips(lines, read_headers(lines)).drop("vintage")


def union_trip_vintages(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Clean trips of all landed files (plain files and each archive's chosen member)."""
    return clean_trips(lines, landed_files(lines, members))


def hourly_demand_one_pass(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Trips and mean ride minutes per (station, ds, hour) of the files in ``headers``, in one parse.

    The per-file choice between ``tripduration`` and the timestamps needs the
    whole file, so both ride lengths are computed for every line and counted per
    (file, station, date, hour) together with whether the file's durations are
    numeric so far. Those partial counts (bounded by stations x hours per file, not
    by lines) are stored; one flag per file is aggregated from them and joined back,
    so a huge file stays spread over the tasks. The chosen counts are then summed
    per station-hour. Equal to ``hourly_demand(clean_trips(...))``.
    """
    partial = _materialized(hourly_counts_by_file(lines, headers))
    flags = partial.groupBy(*[F.col(c).alias(f"n_{c}") for c in FILE_KEY]).agg(F.bool_and("numeric").alias("numeric_file"))
    same_file = (F.col("source_path") == F.col("n_source_path")) & F.col("member_name").eqNullSafe(F.col("n_member_name"))
    chosen = join_checked(partial, flags, same_file).select(
        "start_station_id",
        "ds",
        "hour",
        F.when(F.col("numeric_file"), F.col("n_duration")).otherwise(F.col("n_times")).alias("n"),
        F.when(F.col("numeric_file"), F.col("s_duration")).otherwise(F.col("s_times")).alias("s"),
    )
    return (
        chosen.filter(F.col("n") > 0)
        .groupBy("start_station_id", "ds", "hour")
        .agg(F.sum("n").cast("int").alias("trips"), (F.sum("s") / F.sum("n")).alias("avg_duration_min"))
    )


def hourly_counts_by_file(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Trips and summed minutes per file and station-hour, by ``tripduration`` and by the timestamps.

    ``numeric`` tells whether all durations seen in the group are decimal numbers.
    """
    data = start_station_key(parsed_times(resolved_lines(lines, headers)))
    text = _field("duration")
    has_duration = F.col("duration_pos").isNotNull()
    from_duration = text.try_cast("double") / F.lit(60.0)
    from_times = wall_clock_micros_between(F.col("started_at"), F.col("ended_at")) / F.lit(float(MICROS_PER_MINUTE))
    complete = F.col("started_at").isNotNull() & F.col("start_station_id").isNotNull()
    by_duration = complete & F.coalesce(from_duration.between(MIN_RIDE_MINUTES, MAX_RIDE_MINUTES), F.lit(False))
    by_times = complete & F.coalesce(from_times.between(MIN_RIDE_MINUTES, MAX_RIDE_MINUTES), F.lit(False))
    keyed = data.select(
        *FILE_KEY,
        "start_station_id",
        F.to_date("started_at").cast("string").alias("ds"),
        F.hour("started_at").cast("smallint").alias("hour"),
        (has_duration & (text.isNull() | is_decimal_text(text))).alias("numeric_line"),
        by_duration.alias("by_duration"),
        F.when(by_duration, from_duration).alias("duration_minutes"),
        by_times.alias("by_times"),
        F.when(by_times, from_times).alias("times_minutes"),
    )
    return keyed.groupBy(*FILE_KEY, "start_station_id", "ds", "hour").agg(
        F.bool_and("numeric_line").alias("numeric"),
        F.count_if("by_duration").alias("n_duration"),
        F.sum("duration_minutes").alias("s_duration"),
        F.count_if("by_times").alias("n_times"),
        F.sum("times_minutes").alias("s_times"),
    )
