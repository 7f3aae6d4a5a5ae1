"""Trip archives and gzipped files on disk. All inputs are made up for the tests."""

import gzip
import zipfile

from helpers import csv_lines, members, rows_of
from test_files_on_disk import trip_file

from velocast.plans.features import build_features, run_archive_job, run_file_job
from velocast.schemas import FEATURE_COLUMNS
from velocast.sources import compressed_files

ARCHIVES = {
    "a.zip": {"x-tripdata.csv": trip_file(1, 50), "notes.csv": "a,b\n1,2", "README.txt": "hello"},
    "b.ZIP": {"JC/JC-TripData.CSV": trip_file(2, 30) + "\n", "__MACOSX/JC/._JC-TripData.CSV": "junk"},
    "none.zip": {"README.txt": "no trips"},
    "untimed.zip": {"tripdata.csv": "ride_id,start_station_id\n1,2\n"},
    "empty.zip": {},
}


def write_archives(folder):
    for name, files in ARCHIVES.items():
        with zipfile.ZipFile(folder / name, "w", zipfile.ZIP_DEFLATED) as archive:
            for member, text in files.items():
                archive.writestr(member, text)
    (folder / "broken.zip").write_bytes(b"not an archive")


def test_archives_give_the_features_of_their_lines(spark, tmp_path):
    (tmp_path / "in").mkdir()
    write_archives(tmp_path / "in")
    got = run_archive_job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    lines = csv_lines(spark, {(a, m): t.removesuffix("\n") for a, files in ARCHIVES.items() for m, t in files.items()})
    listing = members(spark, [(a, m) for a, files in ARCHIVES.items() for m in files])
    assert rows_of(got, *FEATURE_COLUMNS[:5]) == rows_of(build_features(lines, listing).features, *FEATURE_COLUMNS[:5])
    skipped = spark.read.parquet(str(tmp_path / "out_skipped_archives")).collect()
    assert sorted(r["archive_path"].rsplit("/", 1)[-1] for r in skipped) == ["broken.zip", "empty.zip", "none.zip"]
    (untimed,) = spark.read.parquet(str(tmp_path / "out_skipped_files")).collect()
    assert untimed["source_path"].endswith("untimed.zip")


def test_members_are_read_in_blocks(spark, tmp_path, monkeypatch):
    data = "h\r\n" + "é" * 40 + "\n\n" + "x" * 100 + "\nlast"
    raw = data.encode() + b"\xff!\n"
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as archive:
        archive.writestr("m.csv", raw)
    with zipfile.ZipFile(tmp_path / "a.zip") as archive:
        for block in (1, 7, 64, 4096):
            monkeypatch.setattr(compressed_files, "BLOCK_BYTES", block)
            with archive.open("m.csv") as stream:
                rows = [r for b in compressed_files._numbered_lines(stream, "p", "m") for r in b.to_pylist()]
            assert [r["line"] for r in rows] == (data + "!").split("\n")
            assert [r["line_no"] for r in rows] == [1, 2, 3, 4, 5]


def test_plain_and_gzipped_files_give_one_table(spark, tmp_path):
    (tmp_path / "in").mkdir()
    texts = {"a.csv": trip_file(1, 20), "b.csv.gz": trip_file(2, 10), "C.CSV.GZ": trip_file(1, 5), "d.txt": trip_file(3, 4)}
    for name, text in texts.items():
        data = (text + "\n").encode()
        (tmp_path / "in" / name).write_bytes(gzip.compress(data) if name.lower().endswith(".gz") else data)
    got = run_file_job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    lines = csv_lines(spark, {(name, None): text for name, text in texts.items()})
    want = build_features(lines, members(spark, [])).features
    assert rows_of(got, *FEATURE_COLUMNS[:5]) == rows_of(want, *FEATURE_COLUMNS[:5])
    assert sum(r["trips"] for r in got.collect()) == 39
