"""Snapshots, weather and the serving side: boundaries and golden cases."""

import datetime as dt

import pytest

from helpers import rows_of, utc
from velocast.functions.json_text import is_valid_json
from velocast.operators import snapshots, training, weather
from velocast.schemas import STATION_STATUS_RAW, WEATHER_DATA

DOC = '{"data": {"stations": [{"station_id": "A1", "num_bikes_available": 3, "last_reported": 1751328000}, {"station_id": 3001}]}}'


def test_json_validity(spark):
    # Made-up documents, several deliberately malformed.
    docs = ['{"a":1}', '{"a":1,"a":2}', '{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":NaN}', '{"a":1', "[1,2,]"]
    df = spark.createDataFrame([(d,) for d in docs], "d string")
    got = [r[0] for r in df.select(is_valid_json(df["d"])).collect()]
    assert got == [True, True, False, False, False, False, False, False]


def test_snapshot_checks_and_months(spark):
    # Made-up polls; one body is deliberately truncated.
    rows = [
        (utc(2025, 6, 30, 23, 59, 59), DOC),
        (utc(2025, 7, 1), DOC),
        (utc(2025, 9, 1), DOC),
        (utc(2025, 7, 2), '{"data": '),
        (utc(2025, 7, 3), None),
    ]
    checked = snapshots.snapshot_checks(spark.createDataFrame(rows, STATION_STATUS_RAW))
    assert rows_of(snapshots.rejected_snapshots(checked), "reason") == [("invalid_json",), ("null_json_doc",)]
    ranged = snapshots.month_range_check(snapshots.accepted_snapshots(checked))
    assert rows_of(ranged, "month", "in_range") == [("2025-06", True), ("2025-07", True), ("2025-09", False)]


def test_flatten_and_lookup(spark):
    stored = spark.createDataFrame([(utc(2025, 7, 1), DOC), (utc(2025, 7, 2), '{"data": {"stations": []}}')], STATION_STATUS_RAW)
    flat = snapshots.flatten_station_status(stored)
    assert rows_of(flat, "station_id", "num_bikes_available", "last_reported") == [
        ("3001", None, None),
        ("A1", 3, dt.datetime(2025, 7, 1)),
    ]
    assert snapshots.snapshot_station_lookup(stored, "3001").count() == 1


def test_latest_status_ties(spark):
    rows = [
        ("A", utc(2025, 7, 1), 1, 1, utc(2025, 7, 1)),
        ("A", utc(2025, 7, 2), 2, 1, utc(2025, 7, 1)),
        ("A", utc(2025, 7, 2), None, 1, utc(2025, 7, 1)),
        ("B", utc(2025, 7, 2), 5, 1, utc(2025, 7, 1)),
        ("B", utc(2025, 7, 2), 4, 1, utc(2025, 7, 1, 1)),
    ]
    flat = spark.createDataFrame(
        rows, "station_id string, snapshot_ts timestamp, num_bikes_available int, num_docks_available int, last_reported timestamp"
    )
    assert rows_of(snapshots.latest_station_status(flat), "station_id", "num_bikes_available") == [("A", 2), ("B", 4)]


def test_snapshots_in_range_keeps_ties(spark):
    rows = [(utc(2025, 8, d), DOC) for d in (1, 2, 3, 3, 4)] + [(utc(2025, 9, 1), DOC)]
    stored = spark.createDataFrame(rows, STATION_STATUS_RAW)
    got = rows_of(snapshots.snapshots_in_range(stored, utc(2025, 8, 1), utc(2025, 9, 1), n=2), "rank", "ts")
    assert got == [(1, dt.datetime(2025, 8, 4)), (2, dt.datetime(2025, 8, 3)), (2, dt.datetime(2025, 8, 3))]


def test_weather_join_fan_out_and_last_day(spark):
    readings = [
        (dt.datetime(2024, 1, 5, 8, 2), 30.0, 10.0, 5.0),
        (dt.datetime(2024, 1, 5, 9, 1), 31.0, 10.0, 5.0),
        (dt.datetime(2024, 1, 5, 9, 31), 32.0, 10.0, 5.0),
        (dt.datetime(2024, 1, 6, 23, 0), 33.0, 10.0, 5.0),
        (dt.datetime(2024, 1, 7, 0, 0), 34.0, 10.0, 5.0),
    ]
    w = spark.createDataFrame(readings, WEATHER_DATA)
    keyed = weather.weather_in_range(w, "2024-01-05", "2024-01-06")
    assert keyed.count() == 4
    feats = spark.createDataFrame(
        [("A", "2024-01-05", 7, 1), ("A", "2024-01-05", 8, 1), ("A", "2024-01-05", 9, 1)],
        "start_station_id string, ds string, hour smallint, trips int",
    )
    got = rows_of(weather.join_weather(feats, keyed), "hour", "temperature_f")
    assert got == [(7, None), (8, 30.0), (9, 31.0), (9, 32.0)]
    avg = weather.weather_hourly_average(w).filter("hour = 9").first()
    assert (avg["temperature_f"], avg["n_readings"]) == (31.5, 2)


def test_standardize_golden(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (None,)], "x double")
    stats = training.fit_scaler(df, ["x"])
    got = [r["z_x"] for r in training.standardize(df, stats).collect()]
    assert got[:3] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6) and got[3] is None


def test_metrics_golden(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.0), (4.0, 6.0)], "label double, prediction double")
    m = training.regression_metrics(df).first()
    assert (m["rmse"], m["mae"], m["r2"]) == pytest.approx((1.0, 0.5, 0.2))
    const = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "label double, prediction double")
    assert training.regression_metrics(const).first()["r2"] == 1.0
    folds = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4, 5)], "rmse double")
    s = training.cv_summary(folds).first()
    assert (s["cv_rmse_mean"], s["cv_rmse_std"]) == pytest.approx((3.0, 1.414214), abs=1e-6)


def test_prediction_rounding_half_even(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(0.5,), (2.5,), (3.5,)], "p double")
    assert [r[0] for r in df.select(F.bround("p", 0).cast("int")).collect()] == [0, 2, 4]


def test_snapshot_availability_counts_retries_once(spark):
    doc = '{"data": {"stations": [{"station_id": "A1", "num_bikes_available": 4, "num_docks_available": 6, "last_reported": 1751328000}]}}'
    later = doc.replace('"num_bikes_available": 4', '"num_bikes_available": 2').replace("1751328000", "1751329000")
    stored = spark.createDataFrame(
        [(utc(2025, 7, 1, 10, 0, 0), doc), (utc(2025, 7, 1, 10, 0, 5), doc), (utc(2025, 7, 1, 10, 30), later)], STATION_STATUS_RAW
    )
    got = snapshots.snapshot_availability_hourly(stored).first()
    assert (got["n_entries"], got["avg_bikes_available"], got["min_bikes_available"], got["avg_docks_available"]) == (2, 3.0, 2, 6.0)


def test_snapshot_availability_counts_every_poll_of_an_idle_station(spark):
    # Made-up polls: the station reports nothing new, the poll's own time moves on.
    doc = '{"last_updated": %d, "data": {"stations": [{"station_id": "A1", "num_bikes_available": %d, "last_reported": 1751328000}]}}'
    stored = spark.createDataFrame(
        [(utc(2025, 7, 1, 10, 0), doc % (1, 4)), (utc(2025, 7, 1, 10, 10), doc % (2, 4)), (utc(2025, 7, 1, 10, 20), doc % (3, 1))],
        STATION_STATUS_RAW,
    )
    got = snapshots.snapshot_availability_hourly(stored).first()
    assert (got["n_entries"], got["avg_bikes_available"], got["min_bikes_available"]) == (3, 3.0, 1)
