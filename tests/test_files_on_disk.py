"""Trip files read from disk, and archives of several parts. All inputs are made up for the tests."""

import gzip

from helpers import csv_lines, members, rows_of

from velocast.plans.features import build_features
from velocast.sources.trip_files import read_csv_lines

HEADER = "ride_id,started_at,ended_at,start_station_id,end_station_id"
COLUMNS = ["start_station_id", "ds", "hour", "trips"]


def trip_file(station: int, rides: int) -> str:
    lines = [f"{i},2025-07-01 {i % 24:02d}:00:00,2025-07-01 {i % 24:02d}:09:00,{station},9" for i in range(rides)]
    return "\n".join([HEADER, *lines])


def test_lines_of_files_are_numbered_across_blocks(spark, tmp_path):
    texts = {"a.csv": trip_file(1, 300), "b.csv": trip_file(2, 5), "c.csv.gz": trip_file(3, 40)}
    for name, text in texts.items():
        data = text.encode()
        (tmp_path / name).write_bytes(gzip.compress(data) if name.endswith(".gz") else data)
    settings = {"spark.sql.files.maxPartitionBytes": "2000", "spark.sql.files.openCostInBytes": "100"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        read = read_csv_lines(spark, str(tmp_path))
        assert read.rdd.getNumPartitions() > 3
        got = {(r["source_path"].rsplit("/", 1)[-1], r["line_no"], r["line"]) for r in read.collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == {(name, i, line) for name, text in texts.items() for i, line in enumerate(text.split("\n"), 1)}
    landed = csv_lines(spark, {(name, None): text for name, text in texts.items()})
    none = members(spark, [])
    from_disk, from_table = (build_features(x, none).features for x in (read_csv_lines(spark, str(tmp_path)), landed))
    assert rows_of(from_disk, *COLUMNS) == rows_of(from_table, *COLUMNS)


def test_all_parts_of_an_archive_are_read_on_request(spark):
    names = ["x-tripdata_1.csv", "x-tripdata_2.csv", "notes.csv"]
    lines = csv_lines(spark, {("x.zip", n): trip_file(i, 1) for i, n in enumerate(names, 1)})
    listing = members(spark, [("x.zip", n) for n in names])
    stations = [rows_of(build_features(lines, listing, every).features, "start_station_id") for every in (False, True)]
    assert stations == [[("1",)], [("1",), ("2",)]]
