"""Golden cases for reading trip files of every header vintage into hourly features."""

import pytest

from helpers import csv_lines, members, rows_of
from velocast.operators import demand, normalize
from velocast.plans.features import build_features
from velocast.sources import trip_files
from velocast.sources.archives import select_training_month, select_zip_member

CURRENT = "\n".join(
    [
        "started_at,ended_at,start_station_name,start_station_id,note",
        "2024-01-05 08:00:00.000,2024-01-05 08:10:00.000,Elm St,A1,kept",
        "2024-01-05 08:59:59.000,2024-01-05 09:19:59.000,Elm St,A1,counts in its start hour",
        "2024-01-05 11:00:00.000,2024-01-05 11:00:30.000,Elm St,A1,lower bound kept",
        "2024-01-05 11:00:00.900,2024-01-05 11:00:30.100,Elm St,A1,29.2 seconds dropped",
        "2024-01-06 00:00:00.000,2024-01-06 08:00:00.000,Elm St,A1,upper bound kept",
        "2024-01-06 00:00:00.000,2024-01-06 08:00:01.000,Elm St,A1,too long",
        "garbage,2024-01-06 08:00:00.000,Elm St,A1,bad start",
        "2024-01-06 09:00:00.000,,Elm St,A1,no end",
        "2024-01-06 09:00:00.000,2024-01-06 09:05:00.000,Elm St,,no per-row name fallback",
        "2024-01-06 10:00:00.000,2024-01-06 09:00:00.000,Elm St,A1,negative",
        "2024-01-07 23:50:00.000,2024-01-08 00:05:00.000,Oak St,B2,crosses midnight",
        "2024-01-07 23:50:00.000,2024-01-08 00:05:00.000,Oak St,B2,duplicate kept",
    ]
)

LEGACY = "\n".join(
    [
        "tripduration,starttime,stoptime,start station id,note",
        "600,9/1/2014 00:00:25,9/1/2014 00:30:25,72,duration column wins",
        "1200,9/1/2014 00:10:00,,72,null end kept",
        ",9/1/2014 00:20:00,9/1/2014 00:25:00,72,null duration dropped",
        "29,9/1/2014 00:30:00,9/1/2014 00:40:00,72,too short",
    ]
)

TITLE = "\n".join(
    [
        "Trip Duration,Start Time,Stop Time,Start Station Name",
        "60,2016-10-01 07:00:00,2016-10-01 07:12:00,Elm St",
    ]
)

FEATURE_HEAD = ["start_station_id", "ds", "hour", "trips", "avg_duration_min", "day_of_week", "is_weekend", "prev_hour_trips"]


def features_of(spark, text, path="landing/x.csv"):
    lines = csv_lines(spark, {(path, None): text})
    return build_features(lines, members(spark, [])).features


def test_current_vintage(spark):
    got = rows_of(features_of(spark, CURRENT), *FEATURE_HEAD)
    assert got == [
        ("A1", "2024-01-05", 8, 2, 15.0, 4, 0, None),
        ("A1", "2024-01-05", 11, 1, 0.5, 4, 0, 2.0),
        ("A1", "2024-01-06", 0, 1, 480.0, 5, 1, 1.0),
        ("B2", "2024-01-07", 23, 2, 15.0, 6, 1, None),
    ]


def test_legacy_vintage_uses_duration_column(spark):
    assert rows_of(features_of(spark, LEGACY), *FEATURE_HEAD) == [("72", "2014-09-01", 0, 2, 15.0, 0, 0, None)]


def test_title_case_vintage_keys_by_name(spark):
    assert rows_of(features_of(spark, TITLE), *FEATURE_HEAD) == [("Elm St", "2016-10-01", 7, 1, 12.0, 5, 1, None)]


def test_vintages_read_together_match_by_name(spark):
    lines = csv_lines(
        spark, {("a/current.csv", None): CURRENT, ("a/legacy.csv", None): LEGACY, ("a/title.csv", None): TITLE}
    )
    trips = normalize.union_trip_vintages(lines, members(spark, []))
    assert rows_of(trips.groupBy("vintage").count(), "vintage", "count") == [
        ("Start Time", 1),
        ("started_at", 6),
        ("starttime", 2),
    ]


def test_missing_end_column_is_reported_not_fatal(spark):
    lines = csv_lines(
        spark,
        {("a/noend.csv", None): "tripduration,starttime,start station id\n600,9/1/2014 00:00:25,72", ("a/ok.csv", None): TITLE},
    )
    build = build_features(lines, members(spark, []))
    assert rows_of(build.skipped_files, "source_path", "error") == [("a/noend.csv", "missing_time_columns")]
    assert build.features.count() == 1


def test_no_station_columns_gives_empty_typed_table(spark):
    out = features_of(spark, "started_at,ended_at\n2024-01-05 08:00:00,2024-01-05 08:10:00")
    assert out.count() == 0
    assert out.columns[:3] == ["start_station_id", "ds", "hour"] and len(out.columns) == 10


def test_one_bad_duration_switches_file_to_timestamps(spark):
    text = "tripduration,starttime,stoptime,start station id\n600,9/1/2014 00:00:00,9/1/2014 00:05:00,72\nabc,9/1/2014 00:10:00,9/1/2014 00:20:00,72"
    lines = csv_lines(spark, {("a/x.csv", None): text})
    got = normalize.trip_lines(lines, trip_files.read_headers(lines))
    assert rows_of(got, "line_no", "ride_minutes", "duration_source") == [
        (2, 5.0, "timestamps"),
        (3, 10.0, "timestamps"),
    ]


def test_station_ids_kept_as_written(spark):
    text = "started_at,ended_at,start_station_id\n2024-01-05 08:00:00,2024-01-05 08:10:00,0072\n2024-01-05 08:00:00,2024-01-05 08:10:00,5329.10\n2024-01-05 08:00:00,2024-01-05 08:10:00,NA"
    got = rows_of(features_of(spark, text), "start_station_id")
    assert got == [("0072",), ("5329.10",)]


def test_row_lags_on_consecutive_hours(spark):
    rows = [("S", f"2024-01-{1 + i // 24:02d}", i % 24, i + 1, 1.0) for i in range(200)]
    hourly = spark.createDataFrame(rows, "start_station_id string, ds string, hour smallint, trips int, avg_duration_min double")
    lagged = {(r["ds"], r["hour"]): r for r in demand.row_lags(hourly).collect()}
    at = lagged[("2024-01-08", 0)]
    assert (at["prev_hour_trips"], at["prev_day_trips"], at["prev_week_trips"]) == (168.0, 145.0, 1.0)
    assert lagged[("2024-01-07", 23)]["prev_week_trips"] is None


def test_calendar_lags_count_empty_hours_as_zero(spark):
    rows = [("S", "2024-01-01", 0, 5), ("S", "2024-01-01", 2, 7), ("S", "2024-01-02", 2, 9)]
    hourly = spark.createDataFrame(rows, "start_station_id string, ds string, hour smallint, trips int")
    got = rows_of(demand.calendar_lags(hourly), "ds", "hour", "lag_1h", "lag_24h", "lag_168h")
    assert got == [
        ("2024-01-01", 0, None, None, None),
        ("2024-01-01", 2, 0.0, None, None),
        ("2024-01-02", 2, 0.0, 7.0, None),
    ]


def test_csv_rules(spark):
    # Made-up file text with a BOM, CR endings, quoted commas, doubled quotes and a short line.
    text = '﻿"a","b c","d"\r\n"x, y","say ""hi""",\r\n\r\nshort,line\r\n1,2,3'
    lines = csv_lines(spark, {("a/q.csv", None): text})
    got = sorted((r["line_no"], sorted(r["fields"].items())) for r in trip_files.scan_csv(lines).collect())
    assert got == [
        (2, [("a", "x, y"), ("b c", 'say "hi"'), ("d", None)]),
        (5, [("a", "1"), ("b c", "2"), ("d", "3")]),
    ]


def test_header_resolution_prefers_first_alias_and_last_case_variant(spark):
    header = "STARTED_AT,starttime,started_at,Stop Time,tripduration,Trip Duration"
    lines = csv_lines(spark, {("a/h.csv", None): header})
    r = trip_files.header_report(trip_files.resolve_headers(trip_files.read_headers(lines))).first()
    assert (r["start_col"], r["end_col"], r["duration_col"], r["error"]) == ("started_at", "Stop Time", "tripduration", None)


@pytest.mark.parametrize(
    "names,chosen",
    [
        (["a.csv", "z-TripData.CSV"], "z-TripData.CSV"),
        (["202401-tripdata_2.csv", "202401-tripdata_1.csv"], "202401-tripdata_1.csv"),
        (["b.csv", "a.csv", "notes.txt"], "a.csv"),
        (["notes.txt", "inner.zip"], None),
    ],
)
def test_zip_member_choice(spark, names, chosen):
    got = select_zip_member(members(spark, [("z.zip", n) for n in names])).first()
    assert got["member_name"] == chosen
    assert got["error"] == (None if chosen else "no_csv_member")


@pytest.mark.parametrize(
    "months,expected",
    [
        (["202412", "202411", "202501", "202410"], "202412"),
        (["202411", "202501", "202410"], "202411"),
        (["202501", "202410"], None),
    ],
)
def test_training_month_choice(spark, months, expected):
    rows = [(f"land/sys-{m}-tripdata.zip", "x.csv") for m in months]
    got = select_training_month(members(spark, rows), "2025-01-15").first()
    assert got["month"] == expected
    assert got["error"] == (None if expected else "no_archive")


def test_training_month_prefers_csv_zip(spark):
    rows = [("land/s-202412-tripdata.zip", "x.csv"), ("land/s-202412-tripdata.csv.zip", "x.csv")]
    assert select_training_month(members(spark, rows), "2025-01-15").first()["archive_path"] == "land/s-202412-tripdata.csv.zip"


def test_one_pass_hourly_equals_line_by_line(spark):
    mixed = "tripduration,starttime,stoptime,start station id\n600,9/1/2014 00:00:00,9/1/2014 00:05:00,72\nabc,9/1/2014 00:10:00,9/1/2014 00:20:00,72"
    files = {
        ("a/current.csv", None): CURRENT,
        ("a/legacy.csv", None): LEGACY,
        ("a/title.csv", None): TITLE,
        ("a/mixed.csv", None): mixed,
    }
    lines = csv_lines(spark, files)
    headers = trip_files.read_headers(lines)
    cols = ["start_station_id", "ds", "hour", "trips", "avg_duration_min"]
    one_pass = rows_of(normalize.hourly_demand_one_pass(lines, headers), *cols)
    by_line = rows_of(demand.hourly_demand(normalize.clean_trips(lines, headers)), *cols)
    assert one_pass == by_line
    assert ("72", "2014-09-01", 0, 4, 11.25) in one_pass


def test_duration_columns_are_read_once(spark):
    text = "starttime,stoptime,start station id,tripduration\n2024-01-01 08:00:00,2024-01-01 08:10:00,7,600"
    lines = csv_lines(spark, {("a.csv", None): text})
    files = normalize.resolved_files(trip_files.read_headers(lines))
    chosen = normalize.with_duration_choice(files, lines)
    assert [r["duration_numeric"] for r in chosen.collect()] == [True]
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    watched = lines.mapInArrow(counted, lines.schema)
    normalize.with_duration_choice(files, watched)
    assert reads.value == 2
