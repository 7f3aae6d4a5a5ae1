"""Constraint checks, the stored trip table and its hourly rollup."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import raw_trips, rows_of, utc
from velocast.operators import quality, rollups
from velocast.session import run_folder
from velocast.sources import trip_store

T0 = utc(2025, 7, 1, 10, 0, 0)


def trip(ride_id, seconds, station=1, member="member", start=T0):
    end = None if seconds is None else start + dt.timedelta(seconds=seconds)
    return (ride_id, start, end, station, 2, member)


def test_duration_and_order_boundaries(spark):
    trips = raw_trips(spark, [trip(1, 0), trip(2, 59), trip(3, 60), trip(4, 86400), trip(5, 86401)])
    assert rows_of(quality.check_time_order(trips), "ride_id") == [(1,)]
    assert rows_of(quality.check_duration(trips), "ride_id") == [(1,), (2,), (5,)]
    reasons = {r["ride_id"]: r["reasons"] for r in quality.validate_trips(trips).collect()}
    assert reasons[1] == ["end_not_after_start", "duration_out_of_range"]
    assert reasons[2] == ["duration_out_of_range"] and reasons[3] == [] and reasons[4] == [] and reasons[5] == ["duration_out_of_range"]


def test_repeats_are_not_violations_but_conflicts_are(spark):
    trips = raw_trips(spark, [trip(1, 600), trip(1, 600), trip(2, 600), trip(2, 700), trip(3, None)])
    checked = rows_of(quality.validate_trips(trips), "ride_id", "copies", "reasons", "valid")
    assert checked == [
        (1, 2, [], True),
        (2, 1, ["conflicting_ride_id"], False),
        (2, 1, ["conflicting_ride_id"], False),
        (3, 1, ["null_ended_at"], False),
    ]
    unique = rows_of(quality.check_unique_ride(trips), "ride_id", "n_rows", "n_distinct_rows")
    assert unique == [(1, 2, 1), (2, 2, 2)]
    nulls = rows_of(quality.check_not_null(trips), "ride_id", "null_columns")
    assert nulls == [(3, ["ended_at"])]


def test_valid_plus_rejected_covers_every_row(spark, data_root):
    from velocast.sources.landing import read_landed

    trips = read_landed(spark, f"{data_root}/odd", "trips_raw")
    checked = quality.validate_trips(trips)
    assert checked.agg(F.sum("copies")).first()[0] == trips.count()
    valid = checked.filter("valid")
    assert valid.count() == valid.select("ride_id").distinct().count()


def test_load_is_idempotent_and_quarantines_changed_rides(spark):
    path = f"{run_folder(spark, 'test_store')}/trips"
    first = raw_trips(spark, [trip(1, 600), trip(2, 600), trip(3, 30)])
    loaded = trip_store.load_trips(spark, first, path)
    assert (loaded.inserted, loaded.quarantined) == (2, 1)
    again = trip_store.load_trips(spark, first, path)
    assert again.inserted == 0
    assert rows_of(trip_store.read_quarantine(spark, path), "ride_id") == [(3,)]
    changed = raw_trips(spark, [trip(2, 900), trip(4, 600)])
    third = trip_store.load_trips(spark, changed, path)
    assert third.inserted == 1
    stored = trip_store.read_trip_table(spark, path)
    assert rows_of(stored, "ride_id") == [(1,), (2,), (4,)]
    assert stored.filter("ride_id = 2").first()["ended_at"] == dt.datetime(2025, 7, 1, 10, 10)
    reasons = rows_of(trip_store.read_quarantine(spark, path), "ride_id", "reasons")
    assert (2, ["ride_id_exists"]) in reasons


def test_refresh_rewrites_only_changed_days(spark):
    base = run_folder(spark, "test_rollup")
    table, rollup = f"{base}/trips", f"{base}/rollup"
    day1 = raw_trips(spark, [trip(1, 600, start=utc(2025, 7, 1, 10)), trip(2, 1200, start=utc(2025, 7, 1, 10, 30), member="casual")])
    day2 = raw_trips(spark, [trip(3, 600, start=utc(2025, 7, 2, 8))])
    loaded = trip_store.load_trips(spark, day1, table)
    assert trip_store.refresh_hourly_stats(spark, table, rollup, loaded.touched_dates) == [dt.date(2025, 7, 1)]
    assert trip_store.refresh_hourly_stats(spark, table, rollup) == []
    loaded = trip_store.load_trips(spark, day2, table)
    assert trip_store.refresh_hourly_stats(spark, table, rollup) == [dt.date(2025, 7, 2)]
    stats = rows_of(trip_store.read_rollup(spark, rollup), "start_station_id", "hour_ts", "trips", "avg_duration", "member_types")
    assert stats == [
        (1, dt.datetime(2025, 7, 1, 10), 2, 15.0, 2),
        (1, dt.datetime(2025, 7, 2, 8), 1, 10.0, 1),
    ]
    assert rollups.check_rollup_key(trip_store.read_rollup(spark, rollup)).count() == 0


def test_refresh_writes_only_changed_hours(spark, tmp_path):
    table, rollup = f"{tmp_path}/trips", f"{tmp_path}/rollup"

    def refresh(rows):
        trip_store.load_trips(spark, raw_trips(spark, rows), table)
        trip_store.refresh_hourly_stats(spark, table, rollup)
        return {str(p) for p in (tmp_path / "rollup").rglob("*.parquet")}

    before = refresh([trip(1, 600, start=utc(2025, 7, 1, 10)), trip(2, 600, start=utc(2025, 7, 1, 11))])
    after = refresh([trip(3, 600, start=utc(2025, 7, 1, 11, 5))])
    assert before < after
    added = spark.read.parquet(*(after - before))
    assert rows_of(added, "hour_ts", "trips", "version") == [(dt.datetime(2025, 7, 1, 11), 2, 2)]
    current = trip_store.read_rollup(spark, rollup)
    assert rows_of(current, "hour_ts", "trips") == [(dt.datetime(2025, 7, 1, 10), 1), (dt.datetime(2025, 7, 1, 11), 2)]


def test_member_types_compare_exactly(spark):
    rows = [trip(i, 600, member=m) for i, m in enumerate(["member", "Member", "MEMBER", "member"])]
    stats = rollups.hourly_station_stats(quality.valid_trips(raw_trips(spark, rows))).first()
    assert (stats["trips"], stats["member_types"]) == (4, 3)


def test_daily_lags_count_rows(spark):
    days = [1, 2, 3, 5, 6, 7, 8, 9, 10]
    rows = [trip(i, 600, start=utc(2025, 7, d, 12)) for i, d in enumerate(days)]
    lagged = rollups.daily_lags(rollups.daily_demand(quality.valid_trips(raw_trips(spark, rows))))
    complete = rollups.daily_complete_rows(lagged)
    assert rows_of(complete, "date") == [(dt.date(2025, 7, 9),), (dt.date(2025, 7, 10),)]


def test_lookups_report_each_match(spark):
    rows = [
        (1, utc(2025, 7, 2), utc(2025, 7, 2, 0, 10), 3001, 3001, "casual"),
        (2, utc(2025, 7, 8), utc(2025, 7, 8, 0, 10), 3001, 5, "casual"),
        (3, utc(2025, 6, 30, 23, 55), utc(2025, 7, 1, 0, 5), 4, 3001, "Casual"),
    ]
    got = rollups.trips_by_key_and_time(raw_trips(spark, rows), 3001, "casual", utc(2025, 7, 1), utc(2025, 7, 8))
    assert rows_of(got, "lookup", "ride_id") == [("end", 1), ("end", 3), ("member", 1), ("start", 1)]


def test_approx_profile_within_five_percent(spark, data_root):
    from velocast.sources.landing import read_landed

    trips = read_landed(spark, f"{data_root}/sf0.01", "trips_raw")
    got = rollups.approx_dataset_profile(trips).first()
    exact_rides = trips.select("ride_id").distinct().count()
    exact_stations = trips.filter("start_station_id is not null").select("start_station_id").distinct().count()
    assert got["n_rows"] == trips.count()
    assert abs(got["approx_rides"] - exact_rides) <= 0.05 * exact_rides
    assert abs(got["approx_stations"] - exact_stations) <= 0.05 * exact_stations


def test_station_flow_balance(spark):
    rows = [
        (1, utc(2025, 7, 1, 10, 50), utc(2025, 7, 1, 11, 5), 1, 2, "member"),
        (2, utc(2025, 7, 1, 10, 10), utc(2025, 7, 1, 10, 40), 2, 1, "member"),
        (3, utc(2025, 7, 1, 10, 20), utc(2025, 7, 1, 10, 21), 1, 1, "casual"),
    ]
    got = rows_of(rollups.station_flow_balance(quality.valid_trips(raw_trips(spark, rows))), "station_id", "hour_ts", "trips_started", "trips_ended", "net_bikes")
    assert got == [
        (1, dt.datetime(2025, 7, 1, 10), 2, 2, 0),
        (2, dt.datetime(2025, 7, 1, 10), 1, 0, -1),
        (2, dt.datetime(2025, 7, 1, 11), 0, 1, 1),
    ]


def test_compaction_keeps_the_rollup_and_its_running_readers(spark):
    folder = run_folder(spark, "test_compaction")
    table, rollup = f"{folder}/trips", f"{folder}/rollup"
    columns = ["start_station_id", "hour_ts", "trips", "avg_duration", "member_types"]

    def ride(n):
        start = utc(2025, 7, 1, 9)
        trip_store.load_trips(spark, raw_trips(spark, [(n, start, start + dt.timedelta(minutes=9 + n), 7, 8, "member")]), table)
        trip_store.refresh_hourly_stats(spark, table, rollup)

    for n in range(3):
        ride(n)
    reader = trip_store.read_rollup(spark, rollup)
    before = rows_of(reader, *columns)
    assert trip_store.compact_rollup(spark, rollup) and not trip_store.compact_rollup(spark, rollup)
    assert rows_of(reader, *columns) == rows_of(trip_store.read_rollup(spark, rollup), *columns) == before
    assert spark.read.parquet(f"{rollup}_1").count() == 1
    ride(3)
    assert rows_of(trip_store.read_rollup(spark, rollup), "trips") == [(4,)]
    assert trip_store.refresh_hourly_stats(spark, table, rollup) == []
