"""DuckDB statements of the trip-file queries (an independent check of the Spark jobs).

They restate the project's CSV rules, header aliases, time layouts and
per-file choices in SQL over the landed ``trip_csv_lines`` and
``archive_members`` tables. ``TRIP_LINES`` defines the shared steps as CTEs;
each query adds its final SELECT.
"""

# Shared steps: cleaned lines, headers, resolved columns, data lines with parsed fields.
TRIP_LINES = r"""
WITH raw AS (
  SELECT source_path, member_name, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM trip_csv_lines
),
headers AS (
  SELECT source_path, member_name,
         list_transform(
           regexp_extract_all(',' || CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END,
                              ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: nullif(CASE WHEN regexp_full_match(x, '"(?:[^"]|"")*"')
                            THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END, '')) AS header
  FROM raw WHERE line_no = 1
),
lowered AS (
  SELECT *, list_reverse(list_transform(header, lambda h: lower(h))) AS rl, len(header) AS n FROM headers
),
positions AS (
  SELECT source_path, member_name, header,
    coalesce(CASE WHEN coalesce(list_position(rl, 'started_at'), 0) > 0 THEN n + 1 - list_position(rl, 'started_at') END,
             CASE WHEN coalesce(list_position(rl, 'starttime'), 0) > 0 THEN n + 1 - list_position(rl, 'starttime') END,
             CASE WHEN coalesce(list_position(rl, 'start time'), 0) > 0 THEN n + 1 - list_position(rl, 'start time') END) AS start_pos,
    coalesce(CASE WHEN coalesce(list_position(rl, 'ended_at'), 0) > 0 THEN n + 1 - list_position(rl, 'ended_at') END,
             CASE WHEN coalesce(list_position(rl, 'stoptime'), 0) > 0 THEN n + 1 - list_position(rl, 'stoptime') END,
             CASE WHEN coalesce(list_position(rl, 'stop time'), 0) > 0 THEN n + 1 - list_position(rl, 'stop time') END) AS end_pos,
    coalesce(CASE WHEN coalesce(list_position(rl, 'start_station_id'), 0) > 0 THEN n + 1 - list_position(rl, 'start_station_id') END,
             CASE WHEN coalesce(list_position(rl, 'start station id'), 0) > 0 THEN n + 1 - list_position(rl, 'start station id') END) AS start_id_pos,
    coalesce(CASE WHEN coalesce(list_position(rl, 'end_station_id'), 0) > 0 THEN n + 1 - list_position(rl, 'end_station_id') END,
             CASE WHEN coalesce(list_position(rl, 'end station id'), 0) > 0 THEN n + 1 - list_position(rl, 'end station id') END) AS end_id_pos,
    coalesce(CASE WHEN coalesce(list_position(rl, 'start_station_name'), 0) > 0 THEN n + 1 - list_position(rl, 'start_station_name') END,
             CASE WHEN coalesce(list_position(rl, 'start station name'), 0) > 0 THEN n + 1 - list_position(rl, 'start station name') END) AS start_name_pos,
    CASE WHEN coalesce(list_position(rl, 'tripduration'), 0) > 0 THEN n + 1 - list_position(rl, 'tripduration') END AS duration_pos,
    CASE WHEN coalesce(list_position(rl, 'started_at'), 0) > 0 THEN 'started_at'
         WHEN coalesce(list_position(rl, 'starttime'), 0) > 0 THEN 'starttime'
         WHEN coalesce(list_position(rl, 'start time'), 0) > 0 THEN 'Start Time' END AS vintage
  FROM lowered
),
resolved AS (
  SELECT *, CASE WHEN start_pos IS NULL OR end_pos IS NULL THEN 'missing_time_columns' END AS error FROM positions
),
chosen AS (
  SELECT archive_path AS source_path,
         coalesce(min(CASE WHEN lower(member_name) LIKE '%.csv' AND lower(member_name) LIKE '%tripdata%' THEN member_name END),
                  min(CASE WHEN lower(member_name) LIKE '%.csv' THEN member_name END)) AS member_name
  FROM archive_members GROUP BY archive_path
),
data AS (
  SELECT r.source_path, r.member_name, r.line_no, f.*  EXCLUDE (source_path, member_name),
         list_transform(regexp_extract_all(',' || r.line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: nullif(CASE WHEN regexp_full_match(x, '"(?:[^"]|"")*"')
                            THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END, '')) AS fields
  FROM raw r JOIN resolved f
    ON r.source_path = f.source_path AND r.member_name IS NOT DISTINCT FROM f.member_name
  WHERE r.line_no > 1 AND r.line <> '' AND f.error IS NULL
),
kept AS (SELECT * FROM data WHERE len(fields) = len(header)),
flags AS (
  SELECT source_path, member_name,
         bool_and(fields[duration_pos] IS NULL OR regexp_full_match(fields[duration_pos], '[+-]?(\d+\.?\d*|\.\d+)')) AS duration_numeric
  FROM kept WHERE duration_pos IS NOT NULL GROUP BY ALL
),
valued AS (
  SELECT k.source_path, k.member_name, k.line_no, k.vintage,
         k.fields[k.start_pos] AS start_text, k.fields[k.end_pos] AS end_text,
         CASE WHEN k.start_id_pos IS NOT NULL THEN k.fields[k.start_id_pos] ELSE k.fields[k.start_name_pos] END AS start_key_text,
         k.fields[k.end_id_pos] AS end_key_text,
         k.fields[k.duration_pos] AS duration_text,
         coalesce(g.duration_numeric, false) AS duration_numeric
  FROM kept k LEFT JOIN flags g
    ON k.source_path = g.source_path AND k.member_name IS NOT DISTINCT FROM g.member_name
),
timed AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(start_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
           AND substr(start_text, 12, 2)::INT < 24 AND substr(start_text, 15, 2)::INT < 60 AND substr(start_text, 18, 2)::INT < 60
        THEN try_cast(start_text AS TIMESTAMP)
      WHEN regexp_full_match(start_text, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}(:\d{2})?')
           AND regexp_extract(start_text, ' (\d+):', 1)::INT < 24
           AND regexp_extract(start_text, ':(\d{2})', 1)::INT < 60
           AND coalesce(nullif(regexp_extract(start_text, ':\d{2}:(\d{2})$', 1), ''), '0')::INT < 60
        THEN try_cast(regexp_extract(start_text, '/(\d{4}) ', 1) || '-' || lpad(regexp_extract(start_text, '^(\d+)/', 1), 2, '0') || '-'
             || lpad(regexp_extract(start_text, '^\d+/(\d+)/', 1), 2, '0') || ' ' || lpad(regexp_extract(start_text, ' (\d+):', 1), 2, '0')
             || ':' || regexp_extract(start_text, ':(\d{2})', 1) || ':' || coalesce(nullif(regexp_extract(start_text, ':\d{2}:(\d{2})$', 1), ''), '00')
             AS TIMESTAMP)
    END AS started_at,
    CASE
      WHEN regexp_full_match(end_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
           AND substr(end_text, 12, 2)::INT < 24 AND substr(end_text, 15, 2)::INT < 60 AND substr(end_text, 18, 2)::INT < 60
        THEN try_cast(end_text AS TIMESTAMP)
      WHEN regexp_full_match(end_text, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}(:\d{2})?')
           AND regexp_extract(end_text, ' (\d+):', 1)::INT < 24
           AND regexp_extract(end_text, ':(\d{2})', 1)::INT < 60
           AND coalesce(nullif(regexp_extract(end_text, ':\d{2}:(\d{2})$', 1), ''), '0')::INT < 60
        THEN try_cast(regexp_extract(end_text, '/(\d{4}) ', 1) || '-' || lpad(regexp_extract(end_text, '^(\d+)/', 1), 2, '0') || '-'
             || lpad(regexp_extract(end_text, '^\d+/(\d+)/', 1), 2, '0') || ' ' || lpad(regexp_extract(end_text, ' (\d+):', 1), 2, '0')
             || ':' || regexp_extract(end_text, ':(\d{2})', 1) || ':' || coalesce(nullif(regexp_extract(end_text, ':\d{2}:(\d{2})$', 1), ''), '00')
             AS TIMESTAMP)
    END AS ended_at,
    CASE WHEN start_key_text IN ('NA', 'N/A', 'NULL', 'NaN') THEN NULL ELSE start_key_text END AS start_station_id,
    CASE WHEN end_key_text IN ('NA', 'N/A', 'NULL', 'NaN') THEN NULL ELSE end_key_text END AS end_station_id
  FROM valued
),
trip_lines AS (
  SELECT *,
    CASE WHEN duration_numeric THEN CAST(duration_text AS DOUBLE) / 60.0
         ELSE (epoch_us(ended_at) - epoch_us(started_at)) / 60000000.0 END AS ride_minutes,
    CASE WHEN duration_numeric THEN 'tripduration' ELSE 'timestamps' END AS duration_source
  FROM timed
),
complete AS (
  SELECT * FROM trip_lines WHERE started_at IS NOT NULL AND ride_minutes IS NOT NULL AND start_station_id IS NOT NULL
),
clean AS (SELECT * FROM complete WHERE ride_minutes BETWEEN 0.5 AND 480),
landed AS (
  SELECT c.* FROM clean c
  WHERE c.member_name IS NULL
     OR EXISTS (SELECT 1 FROM chosen m WHERE m.source_path = c.source_path AND m.member_name = c.member_name)
),
hourly AS (
  SELECT start_station_id, strftime(started_at, '%Y-%m-%d') AS ds, CAST(hour(started_at) AS SMALLINT) AS hour,
         CAST(count(*) AS INTEGER) AS trips, avg(ride_minutes) AS avg_duration_min
  FROM landed GROUP BY ALL
),
features AS (
  SELECT start_station_id, ds, hour, trips, CAST(avg_duration_min AS FLOAT) AS avg_duration_min,
         CAST(isodow(CAST(ds AS DATE)) - 1 AS TINYINT) AS day_of_week,
         CAST(CASE WHEN isodow(CAST(ds AS DATE)) >= 6 THEN 1 ELSE 0 END AS TINYINT) AS is_weekend,
         CAST(lag(trips, 1) OVER w AS FLOAT) AS prev_hour_trips,
         CAST(lag(trips, 24) OVER w AS FLOAT) AS prev_day_trips,
         CAST(lag(trips, 168) OVER w AS FLOAT) AS prev_week_trips
  FROM hourly
  WINDOW w AS (PARTITION BY start_station_id ORDER BY ds, hour)
)
"""

LINE_KEY = "source_path, member_name, line_no"

# The rows of all plain files and of every CSV file of each archive, instead of one member each.
ALL_CSV_FILES = TRIP_LINES.replace(
    "OR EXISTS (SELECT 1 FROM chosen m WHERE m.source_path = c.source_path AND m.member_name = c.member_name)",
    "OR (lower(c.member_name) LIKE '%.csv' AND NOT regexp_matches(c.member_name, '(^|/)__MACOSX/'))",
)

STATEMENTS = {
    "trip_loss_report": TRIP_LINES
    + """, lost AS (
  SELECT source_path, member_name,
         CASE WHEN started_at IS NULL THEN 1 WHEN ride_minutes IS NULL THEN 2 WHEN start_station_id IS NULL THEN 3
              WHEN ride_minutes NOT BETWEEN 0.5 AND 480 THEN 4 ELSE 5 END AS reason
  FROM trip_lines
),
counted AS (SELECT source_path, member_name, count(*) FILTER (line_no > 1) AS n_lines FROM raw GROUP BY ALL),
files AS (
  SELECT c.*, c.member_name IS NULL OR m.member_name IS NOT NULL AS landed
  FROM counted c LEFT JOIN chosen m ON m.source_path = c.source_path AND m.member_name = c.member_name
)
SELECT f.source_path, f.member_name, f.landed,
       r.error, f.n_lines,
       CASE WHEN r.error IS NULL THEN f.n_lines - count(l.reason) END AS n_malformed,
       CASE WHEN r.error IS NULL THEN count(*) FILTER (l.reason = 1) END AS n_no_start,
       CASE WHEN r.error IS NULL THEN count(*) FILTER (l.reason = 2) END AS n_no_length,
       CASE WHEN r.error IS NULL THEN count(*) FILTER (l.reason = 3) END AS n_no_station,
       CASE WHEN r.error IS NULL THEN count(*) FILTER (l.reason = 4) END AS n_bad_length,
       CASE WHEN r.error IS NULL THEN count(*) FILTER (l.reason = 5) END AS n_kept
FROM files f
LEFT JOIN resolved r ON r.source_path = f.source_path AND r.member_name IS NOT DISTINCT FROM f.member_name
LEFT JOIN lost l ON l.source_path = f.source_path AND l.member_name IS NOT DISTINCT FROM f.member_name
GROUP BY f.source_path, f.member_name, f.landed, r.error, f.n_lines""",
    "feature_drift": TRIP_LINES
    + """, long AS (
  SELECT CAST(date_trunc('month', CAST(ds AS DATE)) AS DATE) AS month,
         unnest(['trips', 'hour', 'avg_duration_min', 'day_of_week', 'is_weekend', 'prev_hour_trips', 'prev_day_trips', 'prev_week_trips']) AS feature,
         unnest([CAST(trips AS DOUBLE), hour, avg_duration_min, day_of_week, is_weekend, prev_hour_trips, prev_day_trips, prev_week_trips]) AS value
  FROM features
),
totals AS (SELECT month, feature, count(*) AS n, count(value) AS known FROM long GROUP BY ALL),
steps AS (SELECT DISTINCT feature, value FROM long WHERE value IS NOT NULL),
shares AS (
  SELECT t.month, t.feature, s.value,
         CAST(sum(coalesce(c.n, 0)) OVER (PARTITION BY t.month, t.feature ORDER BY s.value) AS DOUBLE) / t.known AS share
  FROM totals t JOIN steps s USING (feature)
  LEFT JOIN (SELECT month, feature, value, count(*) AS n FROM long GROUP BY ALL) c
    ON c.month = t.month AND c.feature = t.feature AND c.value = s.value
  WHERE t.known > 0
)
SELECT strftime(a.month, '%Y-%m') AS month, a.feature, a.n AS n_rows, 1 - a.known / a.n AS null_share, 1 - b.known / b.n AS prev_null_share,
       (SELECT max(abs(x.share - y.share)) FROM shares x JOIN shares y USING (feature, value)
        WHERE x.feature = a.feature AND x.month = a.month AND y.month = b.month) AS drift
FROM totals a JOIN totals b ON b.feature = a.feature AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)""",
    "full_month_features": ALL_CSV_FILES + "SELECT * FROM features",
    "station_crosswalk": TRIP_LINES.replace("WITH raw", "WITH RECURSIVE raw")
    + r""", coordinates AS (
  SELECT fields, start_id_pos, start_name_pos, list_transform(header, lambda h: lower(h)) AS names,
         CASE WHEN list_contains(names, 'start_lat') AND list_contains(names, 'start_lng')
              THEN [list_position(names, 'start_lat'), list_position(names, 'start_lng')]
              WHEN list_contains(names, 'start station latitude') AND list_contains(names, 'start station longitude')
              THEN [list_position(names, 'start station latitude'), list_position(names, 'start station longitude')] END AS place
  FROM kept WHERE start_id_pos IS NOT NULL AND start_name_pos IS NOT NULL
),
named AS (
  SELECT fields[start_id_pos] AS station_key, fields[start_name_pos] AS name, fields[place[1]] AS lat, fields[place[2]] AS lng
  FROM coordinates WHERE place IS NOT NULL
),
places AS (
  SELECT DISTINCT station_key, name, trunc(CAST(lat AS DECIMAL(30, 12)) * 1000) AS lat, trunc(CAST(lng AS DECIMAL(30, 12)) * 1000) AS lng
  FROM named
  WHERE station_key NOT IN ('NA', 'N/A', 'NULL', 'NaN') AND name IS NOT NULL
    AND regexp_full_match(lat, '[+-]?(\d+\.?\d*|\.\d+)') AND regexp_full_match(lng, '[+-]?(\d+\.?\d*|\.\d+)')
),
reached AS (
  SELECT station_key, station_key AS other FROM places
  UNION
  SELECT r.station_key, q.station_key
  FROM reached r JOIN places p ON p.station_key = r.other JOIN places q ON (q.name, q.lat, q.lng) = (p.name, p.lat, p.lng)
),
stations AS (SELECT station_key, min(other) AS station_id FROM reached GROUP BY station_key)
SELECT station_key, station_id, count(*) OVER (PARTITION BY station_id) AS n_keys FROM stations""",
    "resolve_headers": TRIP_LINES
    + """SELECT source_path, member_name, header[start_pos] AS start_col, header[end_pos] AS end_col,
       header[start_id_pos] AS start_id_col, header[end_id_pos] AS end_id_col,
       header[start_name_pos] AS start_name_col, header[duration_pos] AS duration_col, error FROM resolved""",
    "parse_trip_times": TRIP_LINES + f"SELECT {LINE_KEY}, started_at, ended_at FROM trip_lines",
    "start_station_key": TRIP_LINES + f"SELECT {LINE_KEY}, start_station_id FROM trip_lines",
    "end_station_key": TRIP_LINES + f"SELECT {LINE_KEY}, end_station_id FROM trip_lines",
    "ride_minutes": TRIP_LINES + f"SELECT {LINE_KEY}, ride_minutes, duration_source FROM trip_lines",
    "drop_incomplete_trips": TRIP_LINES
    + f"SELECT {LINE_KEY}, started_at, start_station_id, ride_minutes FROM complete",
    "filter_ride_length": TRIP_LINES + f"SELECT {LINE_KEY}, started_at, start_station_id, ride_minutes FROM clean",
    "normalize_trips": TRIP_LINES + f"SELECT {LINE_KEY}, started_at, start_station_id, ride_minutes FROM clean",
    "union_trip_vintages": TRIP_LINES
    + f"SELECT {LINE_KEY}, started_at, start_station_id, ride_minutes, vintage FROM landed",
    "date_hour_bucket": TRIP_LINES
    + f"""SELECT {LINE_KEY}, start_station_id, strftime(started_at, '%Y-%m-%d') AS ds,
       CAST(hour(started_at) AS SMALLINT) AS hour FROM landed""",
    "hourly_demand": TRIP_LINES + "SELECT * FROM hourly",
    "calendar_features": TRIP_LINES
    + "SELECT start_station_id, ds, hour, day_of_week, is_weekend FROM features",
    "lag_prev_hour": TRIP_LINES + "SELECT start_station_id, ds, hour, prev_hour_trips FROM features",
    "lag_prev_day": TRIP_LINES + "SELECT start_station_id, ds, hour, prev_day_trips FROM features",
    "lag_prev_week": TRIP_LINES + "SELECT start_station_id, ds, hour, prev_week_trips FROM features",
    "build_features": TRIP_LINES + "SELECT * FROM features",
    "cast_feature_schema": TRIP_LINES + "SELECT * FROM features",
    "write_features": TRIP_LINES + "SELECT * FROM features",
    "scan_features": TRIP_LINES + "SELECT * FROM features",
    "ordered_features": TRIP_LINES
    + """SELECT row_number() OVER (ORDER BY start_station_id, ds, hour) AS row_no,
       start_station_id, ds, hour, trips FROM features""",
    "feature_date_bounds": TRIP_LINES + "SELECT min(ds) AS min_ds, max(ds) AS max_ds FROM features",
    "distinct_stations": TRIP_LINES + "SELECT DISTINCT start_station_id FROM features",
    "dataset_profile": TRIP_LINES
    + """SELECT count(*) AS n_rows, CAST(10 AS INTEGER) AS n_columns,
       count(DISTINCT start_station_id) AS n_stations FROM features""",
    "calendar_lags": TRIP_LINES
    + """, idx AS (
  SELECT start_station_id, ds, hour, trips,
         (CAST(ds AS DATE) - DATE '1970-01-01') * 24 + hour AS h,
         min((CAST(ds AS DATE) - DATE '1970-01-01') * 24 + hour) OVER (PARTITION BY start_station_id) AS first_h
  FROM hourly
)
SELECT a.start_station_id, a.ds, a.hour,
  CAST(CASE WHEN a.h - 1 >= a.first_h THEN coalesce(b1.trips, 0) END AS FLOAT) AS lag_1h,
  CAST(CASE WHEN a.h - 24 >= a.first_h THEN coalesce(b24.trips, 0) END AS FLOAT) AS lag_24h,
  CAST(CASE WHEN a.h - 168 >= a.first_h THEN coalesce(b168.trips, 0) END AS FLOAT) AS lag_168h
FROM idx a
LEFT JOIN idx b1 ON b1.start_station_id = a.start_station_id AND b1.h = a.h - 1
LEFT JOIN idx b24 ON b24.start_station_id = a.start_station_id AND b24.h = a.h - 24
LEFT JOIN idx b168 ON b168.start_station_id = a.start_station_id AND b168.h = a.h - 168""",
    "training_columns": TRIP_LINES
    + """SELECT start_station_id, ds, hour, CAST(trips AS DOUBLE) AS label, avg_duration_min, day_of_week,
       is_weekend, prev_hour_trips, prev_day_trips, prev_week_trips FROM features""",
    "train_test_split": TRIP_LINES
    + """, keyed AS (
  SELECT start_station_id, ds, hour,
    ('0x' || substr(md5('42:' || start_station_id || ':' || ds || ':' || CAST(hour AS VARCHAR)), 1, 8))::UBIGINT % 5 AS t,
    ('0x' || substr(md5('42:fold:' || start_station_id || ':' || ds || ':' || CAST(hour AS VARCHAR)), 1, 8))::UBIGINT % 5 AS f
  FROM features
)
SELECT start_station_id, ds, hour, CASE WHEN t = 0 THEN 'test' ELSE 'train' END AS split,
       CAST(CASE WHEN t <> 0 THEN f END AS INTEGER) AS fold FROM keyed""",
}

SPLIT_CTE = """, split AS (
  SELECT *,
    CASE WHEN ('0x' || substr(md5('42:' || start_station_id || ':' || ds || ':' || CAST(hour AS VARCHAR)), 1, 8))::UBIGINT % 5 = 0
         THEN 'test' ELSE 'train' END AS split,
    CAST(('0x' || substr(md5('42:fold:' || start_station_id || ':' || ds || ':' || CAST(hour AS VARCHAR)), 1, 8))::UBIGINT % 5 AS INTEGER) AS fold
  FROM features
)
"""

STATEMENTS["regression_metrics"] = (
    TRIP_LINES
    + SPLIT_CTE
    + """, s AS (SELECT CAST(trips AS DOUBLE) AS y, CAST(prev_hour_trips AS DOUBLE) AS p FROM split
           WHERE split = 'test' AND prev_hour_trips IS NOT NULL)
SELECT count(*) AS n_rows, sqrt(avg((p - y) * (p - y))) AS rmse, avg(abs(p - y)) AS mae,
  CASE WHEN var_pop(y) > 0 THEN 1 - avg((p - y) * (p - y)) / var_pop(y)
       WHEN var_pop(y) = 0 THEN CASE WHEN avg((p - y) * (p - y)) = 0 THEN 1.0 ELSE 0.0 END END AS r2
FROM s"""
)

STATEMENTS["cv_summary"] = (
    TRIP_LINES
    + SPLIT_CTE
    + """, folds AS (
  SELECT fold, sqrt(avg((CAST(prev_hour_trips AS DOUBLE) - trips) * (CAST(prev_hour_trips AS DOUBLE) - trips))) AS rmse
  FROM split WHERE split = 'train' AND prev_hour_trips IS NOT NULL GROUP BY fold
)
SELECT CAST(count(*) AS INTEGER) AS n_folds, avg(rmse) AS cv_rmse_mean, stddev_pop(rmse) AS cv_rmse_std FROM folds"""
)

STATEMENTS["standardize_features"] = (
    TRIP_LINES
    + SPLIT_CTE
    + """, st AS (
  SELECT avg(hour) AS m1, stddev_pop(hour) AS s1, avg(avg_duration_min) AS m2, stddev_pop(avg_duration_min) AS s2,
         avg(day_of_week) AS m3, stddev_pop(day_of_week) AS s3, avg(is_weekend) AS m4, stddev_pop(is_weekend) AS s4,
         avg(prev_hour_trips) AS m5, stddev_pop(prev_hour_trips) AS s5, avg(prev_day_trips) AS m6,
         stddev_pop(prev_day_trips) AS s6, avg(prev_week_trips) AS m7, stddev_pop(prev_week_trips) AS s7
  FROM split WHERE split = 'train'
)
SELECT start_station_id, ds, hour, split,
  (hour - m1) / CASE WHEN s1 = 0 THEN 1 ELSE s1 END AS z_hour,
  (avg_duration_min - m2) / CASE WHEN s2 = 0 THEN 1 ELSE s2 END AS z_avg_duration_min,
  (day_of_week - m3) / CASE WHEN s3 = 0 THEN 1 ELSE s3 END AS z_day_of_week,
  (is_weekend - m4) / CASE WHEN s4 = 0 THEN 1 ELSE s4 END AS z_is_weekend,
  (prev_hour_trips - m5) / CASE WHEN s5 = 0 THEN 1 ELSE s5 END AS z_prev_hour_trips,
  (prev_day_trips - m6) / CASE WHEN s6 = 0 THEN 1 ELSE s6 END AS z_prev_day_trips,
  (prev_week_trips - m7) / CASE WHEN s7 = 0 THEN 1 ELSE s7 END AS z_prev_week_trips
FROM split, st"""
)

SELECT_ZIP_MEMBER_SQL = """
SELECT archive_path,
       coalesce(min(CASE WHEN lower(member_name) LIKE '%.csv' AND lower(member_name) LIKE '%tripdata%' THEN member_name END),
                min(CASE WHEN lower(member_name) LIKE '%.csv' THEN member_name END)) AS member_name,
       CASE WHEN min(CASE WHEN lower(member_name) LIKE '%.csv' THEN member_name END) IS NULL
            THEN 'no_csv_member' END AS error
FROM archive_members GROUP BY archive_path
"""

SELECT_TRAINING_MONTH_SQL = r"""
WITH names AS (
  SELECT DISTINCT archive_path,
         regexp_extract(regexp_extract(archive_path, '[^/]*$'), '^(.+)-(\d{6})-tripdata\.(csv\.)?zip$', 1) AS system,
         regexp_extract(regexp_extract(archive_path, '[^/]*$'), '^(.+)-(\d{6})-tripdata\.(csv\.)?zip$', 2) AS month,
         regexp_extract(regexp_extract(archive_path, '[^/]*$'), '^(.+)-(\d{6})-tripdata\.(csv\.)?zip$', 3) = '' AS plain_zip
  FROM archive_members
  WHERE regexp_full_match(regexp_extract(archive_path, '[^/]*$'), '(.+)-(\d{6})-tripdata\.(csv\.)?zip')
),
picked AS (
  SELECT system, month, archive_path,
         row_number() OVER (PARTITION BY system ORDER BY month <> '202508', plain_zip, archive_path) AS rn
  FROM names WHERE month IN ('202508', '202507')
)
SELECT s.system, p.month, p.archive_path, CASE WHEN p.system IS NULL THEN 'no_archive' END AS error
FROM (SELECT DISTINCT system FROM names) s LEFT JOIN picked p ON p.system = s.system AND p.rn = 1
"""

STATEMENTS["select_zip_member"] = SELECT_ZIP_MEMBER_SQL
STATEMENTS["select_training_month"] = SELECT_TRAINING_MONTH_SQL
