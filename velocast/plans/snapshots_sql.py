"""DuckDB statements of the snapshot queries."""

from velocast.plans.trips_sql import CHECKED

STORED = """
WITH stored AS (
  SELECT ts, json_doc FROM station_status_raw WHERE json_doc IS NOT NULL AND json_valid(json_doc)
),
flat AS (
  SELECT ts AS snapshot_ts, s.station_id, s.num_bikes_available, s.num_ebikes_available, s.num_docks_available,
         s.is_renting, s.is_returning, to_timestamp(s.last_reported) AS last_reported
  FROM stored,
       unnest(from_json(json_extract(json_doc, '$.data.stations'),
              '[{"station_id":"VARCHAR","num_bikes_available":"INTEGER","num_ebikes_available":"INTEGER",
                 "num_docks_available":"INTEGER","is_renting":"INTEGER","is_returning":"INTEGER",
                 "last_reported":"BIGINT"}]')) AS t(s)
)
"""

STATEMENTS = {
    "empty_station_hours": STORED.rstrip()
    + ", "
    + CHECKED.strip().removeprefix("WITH ")
    + """, empty AS (
  SELECT DISTINCT station_id, to_timestamp(floor(epoch_us(snapshot_ts) / 3600000000.0) * 3600) AS hour_ts
  FROM flat WHERE num_bikes_available = 0
),
counts AS (SELECT CAST(start_station_id AS VARCHAR) AS station_id, epoch_us(hour_ts) AS at, trips FROM hourly),
usual AS (
  SELECT e.station_id, e.hour_ts, avg(c.trips) AS usual_trips
  FROM empty e, unnest([1, 2, 3, 4]) AS w(weeks), counts c
  WHERE c.station_id = e.station_id AND c.at = epoch_us(e.hour_ts) - weeks * 604800000000
    AND (c.station_id, c.at) NOT IN (SELECT (station_id, epoch_us(hour_ts)) FROM empty WHERE station_id IS NOT NULL)
  GROUP BY ALL
)
SELECT e.station_id, e.hour_ts, CAST(coalesce(c.trips, 0) AS BIGINT) AS trips, u.usual_trips
FROM empty e
LEFT JOIN counts c ON c.station_id = e.station_id AND c.at = epoch_us(e.hour_ts)
LEFT JOIN usual u ON u.station_id = e.station_id AND u.hour_ts = e.hour_ts""",
    "rebalancing_moves": STORED.rstrip()
    + ", "
    + CHECKED.strip().removeprefix("WITH ")
    + """, readings AS (
  SELECT station_id, last_reported AS to_ts, num_bikes_available AS bikes FROM flat
  WHERE station_id IS NOT NULL AND num_bikes_available IS NOT NULL AND last_reported IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, last_reported ORDER BY snapshot_ts DESC, num_bikes_available DESC) = 1
),
steps AS (
  SELECT station_id, lag(to_ts) OVER w AS from_ts, to_ts, bikes - lag(bikes) OVER w AS bikes_change
  FROM readings WINDOW w AS (PARTITION BY station_id ORDER BY to_ts)
),
arrived AS (
  SELECT s.station_id, s.to_ts, count(*) AS n FROM steps s JOIN valid v
    ON CAST(v.end_station_id AS VARCHAR) = s.station_id AND v.ended_at > s.from_ts AND v.ended_at <= s.to_ts GROUP BY ALL
),
departed AS (
  SELECT s.station_id, s.to_ts, count(*) AS n FROM steps s JOIN valid v
    ON CAST(v.start_station_id AS VARCHAR) = s.station_id AND v.started_at > s.from_ts AND v.started_at <= s.to_ts GROUP BY ALL
)
SELECT s.*, coalesce(a.n, 0) AS arrivals, coalesce(d.n, 0) AS departures,
       s.bikes_change - coalesce(a.n, 0) + coalesce(d.n, 0) AS moved
FROM steps s LEFT JOIN arrived a USING (station_id, to_ts) LEFT JOIN departed d USING (station_id, to_ts)
WHERE s.from_ts IS NOT NULL""",
    "append_snapshots": STORED + "SELECT * FROM stored",
    "ingest_station_snapshots": STORED
    + "SELECT ts, json_doc, strftime(ts AT TIME ZONE 'UTC', '%Y-%m') AS month FROM stored",
    "stream_snapshots": STORED
    + "SELECT ts, json_doc, strftime(ts AT TIME ZONE 'UTC', '%Y-%m') AS month FROM stored",
    "partition_snapshots": STORED
    + """SELECT * FROM (SELECT ts, json_doc, strftime(ts AT TIME ZONE 'UTC', '%Y-%m') AS month FROM stored)
       WHERE month BETWEEN '2025-06' AND '2025-08'""",
    "check_column_types": """
SELECT ts, CAST(length(json_doc) AS INTEGER) AS doc_length, 'invalid_json' AS reason
FROM station_status_raw WHERE json_doc IS NOT NULL AND NOT json_valid(json_doc)""",
    "snapshots_in_range": STORED
    + """SELECT * FROM (
  SELECT CAST(rank() OVER (ORDER BY ts DESC) AS INTEGER) AS rank, ts, json_doc FROM stored
  WHERE ts >= TIMESTAMPTZ '2025-08-01 00:00:00+00' AND ts < TIMESTAMPTZ '2025-09-01 00:00:00+00'
) WHERE rank <= 10""",
    "flatten_station_status": STORED + "SELECT * FROM flat",
    "snapshot_availability_hourly": STORED.replace(
        "SELECT ts, json_doc FROM station_status_raw", "SELECT min(ts) AS ts, json_doc FROM station_status_raw"
    ).replace("json_valid(json_doc)", "json_valid(json_doc) GROUP BY json_doc")
    + """, e AS (
  SELECT station_id, to_timestamp(floor(epoch_us(snapshot_ts) / 3600000000.0) * 3600) AS hour_ts,
         num_bikes_available, num_docks_available
  FROM flat
)
SELECT station_id, hour_ts, count(*) AS n_entries, avg(num_bikes_available) AS avg_bikes_available,
       min(num_bikes_available) AS min_bikes_available, avg(num_docks_available) AS avg_docks_available
FROM e GROUP BY ALL""",
    "snapshot_station_lookup": STORED
    + """SELECT snapshot_ts, station_id, num_bikes_available, num_docks_available, last_reported
       FROM flat WHERE station_id = '3001'""",
    "latest_station_status": STORED
    + """SELECT station_id, snapshot_ts, num_bikes_available, num_docks_available, last_reported FROM flat
QUALIFY row_number() OVER (PARTITION BY station_id
  ORDER BY snapshot_ts DESC, last_reported DESC NULLS LAST, num_bikes_available DESC NULLS LAST) = 1""",
}
