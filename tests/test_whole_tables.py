"""Cases in which rows, documents or decisions were once overlooked. All inputs are made up for the tests."""

import datetime as dt

from helpers import raw_trips, utc

from velocast.functions.json_text import is_valid_json
from velocast.operators import quality, snapshots, training


def test_json_text_must_be_one_whole_value(spark):
    cases = {
        '{"a":1}': True,
        '{"a":1,"a":2}': True,
        "null": True,
        ' [1, "x"] ': True,
        '{"a":1}]': False,
        '{"a":1}] trailing': False,
        '{"a":1}} trailing': False,
        '1,"x":2': False,
        '1],"x":[2': False,
        "{'a':1}": False,
        "NaN": False,
        '{"a":': False,
        "": False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "doc string")
    assert {r["doc"]: r["ok"] for r in df.select("doc", is_valid_json(df["doc"]).alias("ok")).collect()} == cases


def test_station_with_an_escaped_id_is_found(spark):
    doc = '{"data":{"stations":[{"station_id":"A\\/1","num_bikes_available":3}]}}'
    stored = spark.createDataFrame([(utc(2025, 6, 1), doc)], "ts timestamp, json_doc string")
    assert snapshots.snapshot_station_lookup(stored, "A/1").count() == 1


def test_valid_trips_are_the_rows_without_violations(spark):
    a = utc(2025, 6, 1, 8)
    b = a + dt.timedelta(minutes=9)
    rows = [
        (1, a, b, 1, 2, "member"),
        (1, a, b, 1, 2, "member"),
        (2, a, b, 1, 2, "member"),
        (2, a, b, 1, 2, "casual"),
        (3, a, None, 1, 2, "member"),
        (4, b, a, 1, 2, "member"),
    ]
    trips = raw_trips(spark, rows)
    assert [r["ride_id"] for r in quality.valid_trips(trips).collect()] == [1]
    assert [r["ride_id"] for r in quality.validate_trips(trips).filter("valid").collect()] == [1]


def test_training_rows_have_one_layout(spark):
    rows = spark.range(200).selectExpr("id % 7 as a", "cast(id as double) as b")
    layouts = [
        [p for p in training.fixed_layout(rows.repartition(n), 4).rdd.glom().collect()] for n in (2, 5)
    ]
    assert layouts[0] == layouts[1]
