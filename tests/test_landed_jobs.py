"""Jobs over a folder of landed tables that the tests write: file kinds, skipped files, repeated writes."""

import pytest

from helpers import csv_lines, members, rows_of
from velocast.operators import normalize
from velocast.plans import features, trip_files
from velocast.session import run_folder
from velocast.sources import feature_store
from velocast.sources.trip_files import read_headers

HEADER = "ride_id,started_at,ended_at,start_station_id"
LINE = "%s,2025-07-01 10:00:00,2025-07-01 10:10:00,A1"


@pytest.fixture(scope="module")
def landing(spark):
    folder = run_folder(spark, "test_landing")
    csv_lines(
        spark,
        {
            ("in/a.csv", None): f"{HEADER}\n{LINE % 'a'}",
            ("in/b.csv.gz", None): f"{HEADER}\n{LINE % 'b'}\n{LINE % 'b2'}",
            ("in/c.zip", "202507-trips.csv"): f"{HEADER}\n{LINE % 'c'}",
            ("in/d.csv", None): "ride_id,note\nd,no times",
        },
    ).write.parquet(f"{folder}/trip_csv_lines.parquet")
    members(spark, [("in/c.zip", "202507-trips.csv")]).write.parquet(f"{folder}/archive_members.parquet")
    return folder


def test_each_kind_of_file_is_scanned(spark, landing):
    gzipped = trip_files.scan_csv_gzip(spark, landing).collect()
    assert sorted((r["source_path"], r["line_no"], r["fields"]["ride_id"]) for r in gzipped) == [
        ("in/b.csv.gz", 2, "b"),
        ("in/b.csv.gz", 3, "b2"),
    ]
    zipped = trip_files.scan_zip_csv(spark, landing).collect()
    assert [(r["source_path"], r["member_name"], r["line_no"], r["fields"]["ride_id"]) for r in zipped] == [
        ("in/c.zip", "202507-trips.csv", 2, "c")
    ]


def test_files_without_times_are_reported_and_add_no_trips(spark, landing):
    trips = trip_files.normalize_trips(spark, landing)
    assert rows_of(trips, "source_path", "line_no") == [("in/a.csv", 2), ("in/b.csv.gz", 2), ("in/b.csv.gz", 3), ("in/c.zip", 2)]
    lines = spark.read.parquet(f"{landing}/trip_csv_lines.parquet")
    skipped = normalize.missing_time_columns(read_headers(lines))
    path = f"{run_folder(spark, 'test_skipped')}/report"
    assert features.report_skipped_files(spark, skipped, path) == 1
    assert rows_of(spark.read.parquet(path), "source_path", "error") == [("in/d.csv", "missing_time_columns")]


def test_writing_features_again_replaces_them(spark, landing):
    path = f"{run_folder(spark, 'test_features')}/features"
    rows = features.landed_features(spark, landing)
    for _ in range(2):
        feature_store.write_features(rows, path)
    stored = feature_store.scan_features(spark, path)
    assert rows_of(stored, "start_station_id", "ds", "hour", "trips") == [("A1", "2025-07-01", 10, 4)]
