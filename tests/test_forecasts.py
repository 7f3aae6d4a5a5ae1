"""Forecasts, backtests and comparisons with other records. All inputs are made up for the tests."""

import datetime as dt
import math

from helpers import rows_of, utc
from pyspark.sql import functions as F

from velocast.operators import  stations
from velocast.operators.training import ForestSettings
from velocast.plans import training
from velocast.schemas import FEATURES, HOURLY_STATION_STATS

AS_OF = utc(2025, 9, 1)
SMALL = ForestSettings(num_trees=3, max_depth=4)


def rollup(spark, rows):
    """Station-hours given as hours before AS_OF."""
    return spark.createDataFrame([(s, AS_OF - dt.timedelta(hours=ago), trips, 9.0, 1) for s, ago, trips in rows], HOURLY_STATION_STATS)


def feature_rows(spark, days, trips):
    """Hourly features of one station from 2025-06-01 on."""
    start, rows = dt.datetime(2025, 6, 1), []
    for n in range(days * 24):
        at = start + dt.timedelta(hours=n)
        lags = [float(trips(at - dt.timedelta(hours=k))) if n >= k else None for k in (1, 24, 168)]
        rows.append(("s", f"{at:%Y-%m-%d}", at.hour, trips(at), 10.0, at.weekday(), int(at.weekday() >= 5), *lags))
    return spark.createDataFrame(rows, FEATURES)


def test_no_month_trains_on_itself(spark):
    # July has ten times June's trips, so a forest that saw July would forecast more than June ever had.
    trips = lambda at: (1 if at.month < 7 else 10) * (1 + at.hour % 3)
    features = feature_rows(spark, 66, trips)
    june, july = training.backtest_months(features, SMALL).orderBy("month").collect()
    assert (june["month"], june["n_train"], june["n_test"]) == ("2025-07", 720, 744)
    assert (july["month"], july["n_train"]) == ("2025-08", 744)
    assert june["rmse"] >= june["mae"] >= 17  # July's mean of 20 less June's largest count of 3
    assert july["naive_rmse"] == 0 and june["naive_rmse"] < 13
    assert training.backtest_months(features.filter("ds < '2025-07-01'"), SMALL).count() == 0


def test_stations_are_linked_through_chains_of_places(spark):
    rows = [(f"k{n:03}", (f"place {n + d}", "40.1", "-73.9")) for n in range(150) for d in (0, 1)] + [("x", ("elsewhere", "1", "2"))]
    places = spark.createDataFrame(rows, "station_key string, place struct<name: string, lat: string, lng: string>")
    got = stations.station_crosswalk(places)
    assert rows_of(got, "station_key", "station_id", "n_keys") == [(f"k{n:03}", "k000", 150) for n in range(150)] + [("x", "x", 1)]


def test_coordinates_are_cut_not_rounded(spark):
    texts = {"40.7129": "40.712", "-73.9": "-73.900", "-0.0004": "0.000", "+07.": "7.000", ".5": "0.500", "-.9999": "-0.999"}
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", stations._cut(F.col("t")).alias("cut"))
    assert {r["t"]: r["cut"] for r in df.collect()} == texts
