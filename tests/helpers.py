"""Small inputs built by the tests."""

from __future__ import annotations

import datetime as dt

from velocast.schemas import ARCHIVE_MEMBERS, TRIP_CSV_LINES, TRIPS_RAW


def csv_lines(spark, files: dict):
    """A trip_csv_lines table from {(source_path, member_name): text}; lines split on \\n only."""
    rows = []
    for (path, member), text in files.items():
        for i, line in enumerate(text.split("\n"), start=1):
            rows.append((path, member, i, line))
    return spark.createDataFrame(rows, TRIP_CSV_LINES)


def members(spark, rows: list[tuple[str, str]]):
    stamp = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(a, m, 1, 1, stamp) for a, m in rows], ARCHIVE_MEMBERS)


def utc(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


def raw_trips(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, TRIPS_RAW)


def rows_of(df, *cols) -> list[tuple]:
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
