"""Constraint checks of the stored trip table, as valid rows plus violations.

The stored table's rules: every column required, ``ride_id`` unique, end
strictly after start, and a length of 1 to 1,440 minutes. Checks run on
distinct rows (exact repeats are not violations) with map-side combining, and
ride-id conflicts are found by aggregating distinct rows per ride id and
joining the (few) conflicting ids back, so a ride id with very many rows never
lands in a single window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.functions.json_text import allow_repeated_keys, is_valid_json
from velocast.functions.times import instant_micros_between
from velocast.schemas import TRIP_COLUMNS

# Length bounds of the stored trip table, in microseconds, both inclusive.
MIN_TRIP_MICROS = 60_000_000
MAX_TRIP_MICROS = 86_400_000_000

NULLABLE_TRIP_COLUMNS = TRIP_COLUMNS[1:]


def _duration_micros() -> F.Column:
    return instant_micros_between(F.col("started_at"), F.col("ended_at"))


def _both_times() -> F.Column:
    return F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()


def distinct_trip_rows(trips: DataFrame) -> DataFrame:
    """One row per distinct trip row (nulls equal), with ``copies``."""
    return trips.groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def conflicting_rides(distinct_rows: DataFrame) -> DataFrame:
    """Ride ids that occur in two or more distinct rows."""
    return (
        distinct_rows.groupBy("ride_id")
        .agg(F.count(F.lit(1)).alias("n_versions"))
        .filter(F.col("n_versions") > 1)
        .select("ride_id", F.lit(True).alias("conflict"))
    )


def validate_trips(trips: DataFrame) -> DataFrame:
    """Every distinct trip row with copies, its violations (in a fixed order) and ``valid``."""
    rows = distinct_trip_rows(trips)
    rows = rows.join(conflicting_rides(rows), "ride_id", "left")
    return rows.select(*TRIP_COLUMNS, "copies", _violations(F.col("conflict")).alias("reasons")).withColumn(
        "valid", F.size("reasons") == 0
    )


def _violations(conflict: F.Column) -> F.Column:
    """The rules that a row breaks, in a fixed order."""
    micros = _duration_micros()
    return F.array_compact(
        F.array(
            *[F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in NULLABLE_TRIP_COLUMNS],
            F.when(_both_times() & (F.col("ended_at") <= F.col("started_at")), F.lit("end_not_after_start")),
            F.when(
                _both_times() & ~micros.between(MIN_TRIP_MICROS, MAX_TRIP_MICROS),
                F.lit("duration_out_of_range"),
            ),
            F.when(conflict, F.lit("conflicting_ride_id")),
        )
    )


def valid_trips(trips: DataFrame) -> DataFrame:
    """Valid trips, one copy each; each ride id appears once.

    A ride id has one version if the least and the greatest of its rows are equal,
    which takes one pass and combines before the shuffle.
    """
    version = F.struct(*NULLABLE_TRIP_COLUMNS)
    rides = trips.groupBy("ride_id").agg(F.min(version).alias("least"), F.max(version).alias("most"))
    single = rides.filter(F.col("least").eqNullSafe(F.col("most"))).select("ride_id", "least.*")
    return within_rules(single)


def within_rules(rides: DataFrame) -> DataFrame:
    """The valid ones of trips whose ride ids are known to have one version each."""
    return rides.filter(F.size(_violations(F.lit(False))) == 0).select(*TRIP_COLUMNS)


def check_not_null(trips: DataFrame) -> DataFrame:
    """Rows (repeats included) with a missing column, naming the null columns in table order."""
    nulls = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in NULLABLE_TRIP_COLUMNS]))
    return trips.select("ride_id", nulls.alias("null_columns")).filter(F.size("null_columns") > 0)


def check_time_order(trips: DataFrame) -> DataFrame:
    """Rows whose end time is not strictly after the start time."""
    return trips.filter(_both_times() & (F.col("ended_at") <= F.col("started_at"))).select(
        "ride_id", "started_at", "ended_at"
    )


def check_duration(trips: DataFrame) -> DataFrame:
    """Rows whose length lies outside 1 to 1,440 minutes."""
    micros = _duration_micros()
    return trips.filter(_both_times() & ~micros.between(MIN_TRIP_MICROS, MAX_TRIP_MICROS)).select(
        "ride_id", "started_at", "ended_at", (micros / F.lit(60_000_000.0)).alias("duration_minutes")
    )


def check_unique_ride(trips: DataFrame) -> DataFrame:
    """Ride ids in two or more rows: row count and number of distinct full rows."""
    return (
        distinct_trip_rows(trips)
        .groupBy("ride_id")
        .agg(F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"))
        .filter(F.col("n_rows") > 1)
    )


def check_json_payload(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows whose payload is present but not valid JSON."""
    allow_repeated_keys(snapshots.sparkSession)
    return snapshots.filter(F.col("json_doc").isNotNull() & ~is_valid_json(F.col("json_doc"))).select(
        "ts", F.char_length("json_doc").alias("doc_length"), F.lit("invalid_json").alias("reason")
    )
