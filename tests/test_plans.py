"""Physical plans: no Python in the feature job, pushed filters, broadcast weather join."""

import os

from velocast.operators import normalize, weather
from velocast.plans.features import landed_features
from velocast.plans import snapshots, trips
from velocast.sources import trip_files
from velocast.sources.landing import read_landed


def plan_text(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "2000")  # pushed filters are cut off otherwise
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_job_runs_in_the_jvm(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    features = plan_text(landed_features(spark, d))
    assert "Python" not in features and "ArrowEval" not in features
    assert "BroadcastHashJoin" in features
    lines = read_landed(spark, d, "trip_csv_lines")
    plan = plan_text(normalize.hourly_counts_by_file(lines, trip_files.read_headers(lines)))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "BroadcastHashJoin" in plan
    assert "PushedFilters: [IsNotNull(line_no), GreaterThan(line_no,1)" in plan
    assert plan.count("regexp_extract_all") == 1
    header_plan = plan_text(trip_files.read_headers(read_landed(spark, d, "trip_csv_lines")))
    assert "PushedFilters: [IsNotNull(line_no), EqualTo(line_no,1)" in header_plan


def test_lookups_open_only_their_days_and_keys(spark, data_root):
    found = trips.trips_by_key_and_time(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_text(found)
    for lookup, key in (("start", "3001"), ("end", "3001"), ("member", "casual")):
        assert f"= {lookup})" in plan
        assert f"EqualTo(lookup_key,{key})" in plan
    assert plan.count("PartitionFilters: [isnotnull(lookup") == 3 and plan.count(">= 2025-07-01), (day") == 3


def test_a_station_is_found_in_its_part_of_the_index(spark, data_root):
    plan = plan_text(snapshots.snapshot_station_lookup(spark, os.path.join(data_root, "sf0.001")))
    assert "PartitionFilters: [isnotnull(bucket" in plan and "EqualTo(station_id,3001)" in plan


def test_weather_join_broadcasts_the_checked_side(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    features = landed_features(spark, d)
    keyed = weather.weather_in_range(read_landed(spark, d, "weather_data"), "2025-06-01", "2025-08-31")
    plan = plan_text(weather.join_weather(features, keyed))
    assert "BroadcastHashJoin" in plan
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp,2025-06-01T00:00)" in plan
