"""DuckDB statements of the weather queries."""

from velocast.plans.trip_files_sql import TRIP_LINES

STATEMENTS = {
    "scan_sql_table": """
SELECT * FROM weather_data
WHERE timestamp >= TIMESTAMP '2025-06-01 00:00:00' AND timestamp < TIMESTAMP '2025-09-01 00:00:00'""",
    "weather_hourly_average": """
SELECT CAST(timestamp AS DATE) AS ds, CAST(hour(timestamp) AS INTEGER) AS hour,
       avg(temperature_f) AS temperature_f, avg(precipitation_probability) AS precipitation_probability,
       avg(wind_speed_mph) AS wind_speed_mph, count(*) AS n_readings
FROM (SELECT DISTINCT * FROM weather_data) GROUP BY ALL""",
    "weather_in_range": TRIP_LINES
    + """, bounds AS (SELECT CAST(min(ds) AS DATE) AS lo, CAST(max(ds) AS DATE) AS hi FROM features)
SELECT CAST(timestamp AS DATE) AS ds, CAST(hour(timestamp) AS INTEGER) AS hour,
       temperature_f, precipitation_probability, wind_speed_mph
FROM weather_data, bounds
WHERE timestamp >= CAST(lo AS TIMESTAMP) AND timestamp < CAST(hi + 1 AS TIMESTAMP)""",
    "weather_feature_build": TRIP_LINES
    + """, bounds AS (SELECT CAST(min(ds) AS DATE) AS lo, CAST(max(ds) AS DATE) AS hi FROM features),
w AS (
  SELECT CAST(timestamp AS DATE) AS wds, hour(timestamp) AS whour, avg(temperature_f) AS temperature_f,
         avg(precipitation_probability) AS precipitation_probability, avg(wind_speed_mph) AS wind_speed_mph
  FROM (SELECT DISTINCT w.* FROM weather_data w, bounds
        WHERE w.timestamp >= CAST(lo AS TIMESTAMP) AND w.timestamp < CAST(hi + 1 AS TIMESTAMP))
  GROUP BY ALL
)
SELECT f.*, CAST(w.temperature_f AS FLOAT) AS temperature_f,
       CAST(w.precipitation_probability AS FLOAT) AS precipitation_probability,
       CAST(w.wind_speed_mph AS FLOAT) AS wind_speed_mph
FROM features f LEFT JOIN w ON CAST(f.ds AS DATE) = w.wds AND f.hour = w.whour""",
    "join_weather": TRIP_LINES
    + """, bounds AS (SELECT CAST(min(ds) AS DATE) AS lo, CAST(max(ds) AS DATE) AS hi FROM features),
w AS (
  SELECT CAST(timestamp AS DATE) AS wds, hour(timestamp) AS whour,
         temperature_f, precipitation_probability, wind_speed_mph
  FROM weather_data, bounds
  WHERE timestamp >= CAST(lo AS TIMESTAMP) AND timestamp < CAST(hi + 1 AS TIMESTAMP)
)
SELECT f.start_station_id, f.ds, f.hour, f.trips, f.prev_hour_trips,
       CAST(w.temperature_f AS FLOAT) AS temperature_f,
       CAST(w.precipitation_probability AS FLOAT) AS precipitation_probability,
       CAST(w.wind_speed_mph AS FLOAT) AS wind_speed_mph
FROM features f LEFT JOIN w ON CAST(f.ds AS DATE) = w.wds AND f.hour = w.whour""",
}
