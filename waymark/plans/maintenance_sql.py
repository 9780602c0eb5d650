"""DuckDB reference SQL defining the expected results of the table maintenance queries."""

from waymark.plans.ingest_sql import ENRICHED_POINTS, SCAN_ACTIVITY_LABELS
from waymark.plans.shared_sql import (
    USER_WINDOW,
    ACTIVITY_CONTAINS_POINT,
    DISTINCT_STAGED,
    IS_VALID_FIX,
    HAS_VALID_COORDS,
    matching_activity_id,
    seconds,
)
from waymark.plans.tracks_sql import SPEED_SPIKES

WRITE_USERS = "SELECT * FROM users"

WRITE_ACTIVITIES = "SELECT * FROM activities"

WRITE_TRACKPOINTS = "SELECT * FROM trackpoints"

JDBC_TABLES = ENRICHED_POINTS

_LINE_NUMBER = "row_number() OVER (ORDER BY user_id, source_file, line_no)"

ASSIGN_IDS = (
    f"SELECT {_LINE_NUMBER} AS id, user_id, source_file, line_no FROM {DISTINCT_STAGED}"
)

APPEND_TRACKPOINTS = f"""
SELECT (SELECT coalesce(max(id), 0) FROM trackpoints) + {_LINE_NUMBER} AS id, {matching_activity_id()} AS activity_id,
       user_id, lat, lon, altitude, date_days, date_time
FROM {DISTINCT_STAGED} p"""

UPSERT_ACTIVITIES = f"""
WITH delivered AS MATERIALIZED (
    SELECT user_id, start_date_time, end_date_time, last(transportation_mode ORDER BY line_no) AS new_mode
    FROM ({SCAN_ACTIVITY_LABELS}) GROUP BY ALL)
SELECT id, id AS stored_id, user_id, coalesce(new_mode, a.transportation_mode) AS transportation_mode,
       start_date_time, end_date_time,
       if(new_mode IS NOT NULL AND new_mode IS DISTINCT FROM a.transportation_mode, 'updated', 'unchanged') AS outcome
FROM activities a LEFT JOIN delivered USING (user_id, start_date_time, end_date_time)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM activities)
           + row_number() OVER (ORDER BY user_id, start_date_time, end_date_time),
       NULL, user_id, new_mode, start_date_time, end_date_time, 'inserted'
FROM delivered ANTI JOIN activities USING (user_id, start_date_time, end_date_time)"""

RETAG_TRACKPOINTS = f"""
SELECT * FROM (SELECT id, user_id, activity_id AS old_activity_id, {matching_activity_id()} AS new_activity_id FROM trackpoints p)
WHERE old_activity_id IS DISTINCT FROM new_activity_id"""

UNDO_DOUBLE_LOAD = """
WITH labels AS (
    SELECT 'activities' AS table_name, id,
           min(id) OVER (PARTITION BY user_id, transportation_mode, start_date_time, end_date_time) AS kept_id
    FROM activities),
points AS (
    SELECT 'trackpoints', p.id,
           min(p.id) OVER (
               PARTITION BY coalesce(kept_id, activity_id), user_id, lat, lon, altitude, date_days, date_time)
    FROM trackpoints p LEFT JOIN labels a ON a.id = p.activity_id)
SELECT * FROM (FROM labels UNION ALL FROM points) WHERE id <> kept_id"""

CHECK_PRIMARY_KEYS = """
WITH keys AS (
    SELECT 'users' AS table_name, [id] AS key FROM users
    UNION ALL SELECT 'activities', [id::VARCHAR] FROM activities
    UNION ALL SELECT 'trackpoints', [id::VARCHAR] FROM trackpoints
    UNION ALL SELECT 'staged_points', [user_id, source_file, line_no::VARCHAR] FROM staged_points
    UNION ALL SELECT 'users_after_append', [id] FROM (SELECT id FROM users UNION ALL FROM user_folders)),
unsound AS (SELECT table_name, count(*) AS n FROM keys GROUP BY table_name, key HAVING n > 1 OR key[1] IS NULL)
SELECT table_name, count(n) AS violations, coalesce(sum(n), 0)::BIGINT AS affected_rows
FROM unnest(['users', 'activities', 'trackpoints', 'staged_points', 'users_after_append']) AS names(table_name)
LEFT JOIN unsound USING (table_name) GROUP BY table_name"""

CHECK_FOREIGN_KEYS = """
SELECT 'activity_user' AS constraint_name, count(*) AS violations
FROM activities WHERE user_id NOT IN (SELECT id FROM users)
UNION ALL
SELECT 'trackpoint_activity', count(activity_id) FROM trackpoints WHERE activity_id NOT IN (SELECT id FROM activities)
UNION ALL
SELECT 'trackpoint_user', count(*) FROM trackpoints WHERE user_id NOT IN (SELECT id FROM users)"""

USER_DATA_QUALITY = f"""
SELECT p.user_id, count(*) AS point_count,
       count(*) FILTER (date_time IS NULL) AS no_time,
       count(*) FILTER (({HAS_VALID_COORDS}) IS NOT TRUE OR (lat = 0 AND lon = 0)) AS bad_position,
       count(*) FILTER (altitude IS NULL OR altitude = -777) AS no_altitude,
       count(*) FILTER (abs(date_days - (epoch(date_time) - epoch(DATE '1899-12-30')) / 86400) > 1e-4) AS day_mismatch,
       count(*) FILTER (activity_id IS NULL) AS untagged,
       count(*) FILTER (activity_id IS NOT NULL AND a.id IS NULL) AS bad_tag
FROM trackpoints p LEFT JOIN activities a ON a.id = p.activity_id AND {ACTIVITY_CONTAINS_POINT} GROUP BY p.user_id"""

CLEAN_TRACKPOINTS = f"""
WITH sound AS MATERIALIZED (FROM trackpoints WHERE {IS_VALID_FIX} AND NOT (lat = 0 AND lon = 0)),
firsts AS MATERIALIZED (FROM sound QUALIFY id = min(id) OVER (PARTITION BY user_id, date_time)),
spikes AS (WITH trackpoints AS (FROM firsts) FROM ({SPEED_SPIKES})),
judged AS MATERIALIZED (
    SELECT *, CASE WHEN date_time IS NULL THEN 'no_time'
                   WHEN id NOT IN (SELECT id FROM sound) THEN 'bad_position'
                   WHEN id NOT IN (SELECT id FROM firsts) THEN 'repeat'
                   WHEN id IN (SELECT id FROM spikes) THEN 'spike' ELSE 'kept' END AS verdict
    FROM trackpoints),
known AS (FROM judged WHERE verdict = 'kept' AND altitude <> -777),
filled AS (
    SELECT p.id, trunc((a.altitude * {seconds("p.date_time", "b.date_time")}
                        + b.altitude * {seconds("a.date_time", "p.date_time")})
                       / {seconds("a.date_time", "b.date_time")})::INT AS between_them
    FROM (FROM judged WHERE verdict = 'kept' AND coalesce(altitude, -777) = -777) p
    ASOF JOIN known a ON a.user_id = p.user_id AND a.date_time < p.date_time
    ASOF JOIN known b ON b.user_id = p.user_id AND b.date_time > p.date_time
    WHERE {seconds("a.date_time", "b.date_time")} < 300)
SELECT id, user_id, verdict, coalesce(between_them, altitude) AS altitude, between_them IS NOT NULL AS is_filled
FROM judged LEFT JOIN filled USING (id)"""

EXPORT_TRACKS = f"""
WITH steps AS (
    SELECT *, coalesce(activity_id IS DISTINCT FROM lag(activity_id) OVER w OR abs(lon - lag(lon) OVER w) > 180
                       OR {seconds("lag(date_time) OVER w", "date_time")} >= 300, true) AS opens
    FROM trackpoints WHERE {IS_VALID_FIX} WINDOW w AS {USER_WINDOW})
SELECT p.user_id, track_no, activity_id, transportation_mode, min(date_time) AS first_time,
       max(date_time) AS last_time, CASE WHEN count(*) = 1 THEN 'Point' ELSE 'LineString' END AS geometry_type,
       list(lon ORDER BY date_time, p.id) AS lons, list(lat ORDER BY date_time, p.id) AS lats
FROM (SELECT *, sum(opens::INT) OVER {USER_WINDOW}::BIGINT AS track_no FROM steps) p
LEFT JOIN activities a ON a.id = activity_id
GROUP BY p.user_id, track_no, activity_id, transportation_mode"""

ERASE_USERS = """
WITH owned AS (
    SELECT id AS user_id, 'user' AS kind, false AS is_tagged FROM users
    UNION ALL SELECT user_id, 'activity', false FROM activities
    UNION ALL SELECT user_id, 'point',
                     activity_id IS NOT NULL AND activity_id NOT IN (SELECT id FROM activities WHERE user_id = '112')
              FROM trackpoints)
SELECT user_id, count(*) FILTER (stays AND kind = 'user') AS user_rows,
       count(*) FILTER (stays AND kind = 'activity') AS activity_count,
       count(*) FILTER (stays AND kind = 'point') AS point_count,
       count(*) FILTER (stays AND is_tagged) AS tagged_count, count(*) FILTER (NOT stays) AS removed_rows
FROM (SELECT *, user_id <> '112' AS stays FROM owned) GROUP BY user_id"""
