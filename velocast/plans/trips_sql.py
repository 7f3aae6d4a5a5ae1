"""DuckDB statements of the raw-trip queries (an independent check of the Spark jobs).

Instants are compared through epoch microseconds, so the statements do not
depend on the DuckDB session time zone.
"""

# Distinct rows with copies, conflicting ride ids and each row's violations.
CHECKED = """
WITH d AS (
  SELECT ride_id, started_at, ended_at, start_station_id, end_station_id, member_type, count(*) AS copies
  FROM trips_raw GROUP BY ALL
),
conflicts AS (SELECT ride_id FROM d GROUP BY ride_id HAVING count(*) > 1),
checked AS (
  SELECT d.*, list_filter([
      CASE WHEN started_at IS NULL THEN 'null_started_at' END,
      CASE WHEN ended_at IS NULL THEN 'null_ended_at' END,
      CASE WHEN start_station_id IS NULL THEN 'null_start_station_id' END,
      CASE WHEN end_station_id IS NULL THEN 'null_end_station_id' END,
      CASE WHEN member_type IS NULL THEN 'null_member_type' END,
      CASE WHEN started_at IS NOT NULL AND ended_at IS NOT NULL AND ended_at <= started_at THEN 'end_not_after_start' END,
      CASE WHEN started_at IS NOT NULL AND ended_at IS NOT NULL
            AND (epoch_us(ended_at) - epoch_us(started_at)) NOT BETWEEN 60000000 AND 86400000000
           THEN 'duration_out_of_range' END,
      CASE WHEN d.ride_id IN (SELECT ride_id FROM conflicts) THEN 'conflicting_ride_id' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM d
),
valid AS (
  SELECT ride_id, started_at, ended_at, start_station_id, end_station_id, member_type
  FROM checked WHERE len(reasons) = 0
),
hourly AS (
  SELECT start_station_id, to_timestamp(floor(epoch_us(started_at) / 3600000000.0) * 3600) AS hour_ts,
         count(*) AS trips,
         CAST(sum(epoch_us(ended_at) - epoch_us(started_at)) AS DOUBLE) / count(*) / 60000000.0 AS avg_duration,
         count(DISTINCT member_type) AS member_types
  FROM valid GROUP BY ALL
),
daily AS (
  SELECT start_station_id, DATE '1970-01-01' + CAST(floor(epoch_us(started_at) / 86400000000.0) AS INTEGER) AS date,
         count(*) AS rides
  FROM valid GROUP BY ALL
),
daily_lagged AS (
  SELECT *,
    CAST(lag(rides, 1) OVER w AS DOUBLE) AS lag_1d, CAST(lag(rides, 2) OVER w AS DOUBLE) AS lag_2d,
    CAST(lag(rides, 3) OVER w AS DOUBLE) AS lag_3d, CAST(lag(rides, 7) OVER w AS DOUBLE) AS lag_7d
  FROM daily WINDOW w AS (PARTITION BY start_station_id ORDER BY date)
)
"""

STATEMENTS = {
    "validate_trips": CHECKED + "SELECT *, len(reasons) = 0 AS valid FROM checked",
    "load_trips_raw": CHECKED + "SELECT * FROM valid",
    "hourly_station_stats": CHECKED + "SELECT * FROM hourly",
    "refresh_hourly_stats": CHECKED + "SELECT * FROM hourly",
    "stream_hourly_stats": CHECKED + "SELECT * FROM hourly",
    "trips_features_view": CHECKED
    + """SELECT start_station_id, hour_ts, trips AS trip_count, avg_duration AS avg_duration_minutes,
       member_types AS unique_member_types FROM hourly""",
    "check_rollup_key": CHECKED
    + "SELECT start_station_id, hour_ts, count(*) AS n FROM hourly GROUP BY ALL HAVING count(*) > 1",
    "daily_demand": CHECKED + "SELECT * FROM daily",
    "daily_lags": CHECKED + "SELECT * FROM daily_lagged",
    "daily_complete_rows": CHECKED
    + """SELECT * FROM daily_lagged
       WHERE lag_1d IS NOT NULL AND lag_2d IS NOT NULL AND lag_3d IS NOT NULL AND lag_7d IS NOT NULL""",
    "station_flow_balance": CHECKED
    + """, events AS (
  SELECT start_station_id AS station_id, to_timestamp(floor(epoch_us(started_at) / 3600000000.0) * 3600) AS hour_ts,
         1 AS started, 0 AS ended FROM valid
  UNION ALL
  SELECT end_station_id, to_timestamp(floor(epoch_us(ended_at) / 3600000000.0) * 3600), 0, 1 FROM valid
)
SELECT station_id, hour_ts, CAST(sum(started) AS BIGINT) AS trips_started, CAST(sum(ended) AS BIGINT) AS trips_ended,
       CAST(sum(ended) - sum(started) AS BIGINT) AS net_bikes
FROM events GROUP BY ALL""",
    "check_unique_ride": """
SELECT ride_id, sum(copies) AS n_rows, count(*) AS n_distinct_rows FROM (
  SELECT ride_id, started_at, ended_at, start_station_id, end_station_id, member_type, count(*) AS copies
  FROM trips_raw GROUP BY ALL
) GROUP BY ride_id HAVING sum(copies) > 1""",
    "check_not_null": """
SELECT ride_id, list_filter([
    CASE WHEN started_at IS NULL THEN 'started_at' END, CASE WHEN ended_at IS NULL THEN 'ended_at' END,
    CASE WHEN start_station_id IS NULL THEN 'start_station_id' END,
    CASE WHEN end_station_id IS NULL THEN 'end_station_id' END,
    CASE WHEN member_type IS NULL THEN 'member_type' END], lambda x: x IS NOT NULL) AS null_columns
FROM trips_raw
WHERE started_at IS NULL OR ended_at IS NULL OR start_station_id IS NULL OR end_station_id IS NULL OR member_type IS NULL""",
    "check_time_order": """
SELECT ride_id, started_at, ended_at FROM trips_raw
WHERE started_at IS NOT NULL AND ended_at IS NOT NULL AND ended_at <= started_at""",
    "check_duration": """
SELECT ride_id, started_at, ended_at, (epoch_us(ended_at) - epoch_us(started_at)) / 60000000.0 AS duration_minutes
FROM trips_raw
WHERE started_at IS NOT NULL AND ended_at IS NOT NULL
  AND (epoch_us(ended_at) - epoch_us(started_at)) NOT BETWEEN 60000000 AND 86400000000""",
    "trips_by_key_and_time": """
SELECT 'start' AS lookup, * FROM trips_raw
WHERE start_station_id = 3001 AND started_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' AND started_at < TIMESTAMPTZ '2025-07-08 00:00:00+00'
UNION ALL
SELECT 'end' AS lookup, * FROM trips_raw
WHERE end_station_id = 3001 AND ended_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' AND ended_at < TIMESTAMPTZ '2025-07-08 00:00:00+00'
UNION ALL
SELECT 'member' AS lookup, * FROM trips_raw
WHERE member_type = 'casual' AND started_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' AND started_at < TIMESTAMPTZ '2025-07-08 00:00:00+00'""",
}
