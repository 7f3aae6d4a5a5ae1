"""DuckDB statements of the run-history and request queries."""

from velocast.plans.trips_sql import CHECKED

RUNS = """
WITH runs AS (SELECT DISTINCT * FROM run_metrics),
parsed AS (
  SELECT run_id, written_at, model_uri,
         CASE WHEN json_valid(metrics_json) THEN TRY_CAST(json_extract_string(metrics_json, '$.rmse') AS DOUBLE) END AS rmse
  FROM runs
),
gated AS (
  SELECT *, CASE WHEN rmse IS NOT NULL AND NOT isnan(rmse) AND rmse <= 9999 * 0.95
                 THEN 'register' ELSE 'skip_register' END AS decision
  FROM parsed
)
"""

# Request times: yyyy-MM-dd, optionally T/space and HH:mm[:ss[.f]], optionally Z or an offset.
REQUESTS = r"""
WITH req AS (
  SELECT request_id, station_id, timestamp AS t,
         regexp_full_match(coalesce(timestamp, ''),
           '(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d{1,6})?)?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?') AS shaped
  FROM predict_requests
),
parts AS (
  SELECT *,
    regexp_extract(t, '^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d{1,6})?)?)?',
                   ['y', 'mo', 'd', 'h', 'mi', 's', 'f']) AS p
  FROM req
),
parsed AS (
  SELECT request_id, station_id,
    CASE WHEN shaped AND coalesce(nullif(p.h, ''), '0')::INT < 24 AND coalesce(nullif(p.mi, ''), '0')::INT < 60
              AND coalesce(nullif(p.s, ''), '0')::INT < 60
         THEN try_cast(p.y || '-' || p.mo || '-' || p.d || ' ' || coalesce(nullif(p.h, ''), '00') || ':'
                       || coalesce(nullif(p.mi, ''), '00') || ':' || coalesce(nullif(p.s, ''), '00') || coalesce(p.f, '')
                       AS TIMESTAMP) END AS ts
  FROM parts
),
features AS (
  SELECT request_id, station_id,
         CASE WHEN ts IS NOT NULL AND station_id IS NOT NULL THEN ts END AS local_ts,
         CAST(CASE WHEN ts IS NOT NULL AND station_id IS NOT NULL THEN isodow(ts) - 1 END AS TINYINT) AS day_of_week,
         CAST(CASE WHEN ts IS NOT NULL AND station_id IS NOT NULL THEN hour(ts) END AS SMALLINT) AS hour,
         ts IS NOT NULL AND station_id IS NOT NULL AS valid
  FROM parsed
)
"""

STATEMENTS = {
    "served_models": RUNS.replace("WITH runs", "WITH RECURSIVE runs")
    + """, ordered AS (SELECT *, row_number() OVER (ORDER BY written_at, run_id) AS n FROM parsed),
replayed AS (
  SELECT CAST(0 AS BIGINT) AS n, CAST(9999 AS DOUBLE) AS baseline, CAST(NULL AS DOUBLE) AS baseline_rmse, false AS promoted
  UNION ALL
  SELECT o.n, CASE WHEN o.rmse <= r.baseline * 0.95 THEN o.rmse ELSE r.baseline END, r.baseline, coalesce(o.rmse <= r.baseline * 0.95, false)
  FROM replayed r JOIN ordered o ON o.n = r.n + 1
)
SELECT o.run_id, o.model_uri, o.rmse, r.baseline_rmse, o.written_at AS served_from, lead(o.written_at) OVER (ORDER BY o.n) AS served_until
FROM replayed r JOIN ordered o USING (n) WHERE r.promoted""",
    "promotion_gate": RUNS + "SELECT run_id, rmse, decision FROM gated",
    "current_model": RUNS
    + """SELECT run_id, model_uri, written_at, rmse FROM gated WHERE decision = 'register'
       ORDER BY written_at DESC, run_id DESC LIMIT 1""",
    "request_features": REQUESTS + "SELECT * FROM features",
    "request_history_features": CHECKED.replace("WITH d AS", "WITH d0 AS (SELECT 1), d AS")
    + ", "
    + REQUESTS.strip()[len("WITH "):]
    + """, hist AS (SELECT CAST(start_station_id AS BIGINT) AS station_id, hour_ts AT TIME ZONE 'UTC' AS h, trips FROM hourly),
bounds AS (SELECT station_id, min(h) AS first_h, max(h) AS last_h FROM hist GROUP BY station_id),
v AS (SELECT *, date_trunc('hour', local_ts) AS rh FROM features WHERE valid)
SELECT v.request_id, v.station_id, v.hour, v.day_of_week,
  CAST(CASE WHEN v.day_of_week >= 5 THEN 1 ELSE 0 END AS TINYINT) AS is_weekend,
  CAST(CASE WHEN h1.trips IS NOT NULL THEN h1.trips
            WHEN v.rh - INTERVAL 1 HOUR BETWEEN b.first_h AND b.last_h THEN 0 END AS FLOAT) AS prev_hour_trips,
  CAST(CASE WHEN h24.trips IS NOT NULL THEN h24.trips
            WHEN v.rh - INTERVAL 24 HOUR BETWEEN b.first_h AND b.last_h THEN 0 END AS FLOAT) AS prev_day_trips,
  CAST(CASE WHEN h168.trips IS NOT NULL THEN h168.trips
            WHEN v.rh - INTERVAL 168 HOUR BETWEEN b.first_h AND b.last_h THEN 0 END AS FLOAT) AS prev_week_trips
FROM v
LEFT JOIN bounds b ON b.station_id = v.station_id
LEFT JOIN hist h1 ON h1.station_id = v.station_id AND h1.h = v.rh - INTERVAL 1 HOUR
LEFT JOIN hist h24 ON h24.station_id = v.station_id AND h24.h = v.rh - INTERVAL 24 HOUR
LEFT JOIN hist h168 ON h168.station_id = v.station_id AND h168.h = v.rh - INTERVAL 168 HOUR""",
}
