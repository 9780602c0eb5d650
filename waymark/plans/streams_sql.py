"""DuckDB reference queries for the expected output of the streaming jobs after all input is processed."""

from waymark.plans.ingest_sql import SCAN_TRAJECTORIES
from waymark.plans.shared_sql import (
    ACTIVITY_CONTAINS_POINT,
    DISTINCT_STAGED,
    POINT_IN_BOX,
    IS_VALID_FIX,
    cell,
    sessionize,
    step_km,
)
from waymark.plans.tracks_sql import ASSIGN_ACTIVITY

_ON_TIME_POINTS = (
    f"(FROM {DISTINCT_STAGED} WHERE uploaded_at <= date_time + INTERVAL 24 HOUR)"
)

STREAM_LOAD_FILES = f"""
SELECT user_id, date_time::DATE AS point_date, count(DISTINCT source_file) AS file_count, count(*) AS point_count,
       min(date_time) AS first_time, max(date_time) AS last_time
FROM ({SCAN_TRAJECTORIES}) GROUP BY ALL"""

STREAM_TAG_POINTS = f"""
SELECT p.*, lower(transportation_mode) AS transportation_mode
FROM ({ASSIGN_ACTIVITY}) p LEFT JOIN activities a ON a.id = p.activity_id"""

STREAM_LATE_LABELS = f"""
SELECT a.id AS activity_id, a.user_id, count(*) AS point_count,
       min(date_time) AS first_time, max(date_time) AS last_time
FROM {DISTINCT_STAGED} p JOIN activities a ON {ACTIVITY_CONTAINS_POINT} GROUP BY ALL"""

STREAM_ACTIVITY_COUNTS = """
SELECT user_id, sum(row_count)::BIGINT AS activity_count, first(mode ORDER BY named DESC, mode) AS top_mode,
       max(named) AS top_mode_count
FROM (SELECT user_id, lower(transportation_mode) AS mode, count(*) AS row_count, count(transportation_mode) AS named
      FROM activities GROUP BY ALL)
GROUP BY user_id"""

STREAM_HOURLY_CELLS = f"""
SELECT date_trunc('hour', date_time) AS hour_start, {cell(100)}, count(*) AS point_count,
       count(DISTINCT user_id) AS user_count
FROM {_ON_TIME_POINTS} WHERE {IS_VALID_FIX} GROUP BY ALL"""

STREAM_PLACE_VISITORS = f"""
SELECT place_id, user_id, count(*) AS point_count, min(date_time) AS first_seen, max(date_time) AS last_seen
FROM {DISTINCT_STAGED} p JOIN places b ON {POINT_IN_BOX} WHERE date_time IS NOT NULL GROUP BY ALL"""

STREAM_TRIPS = f"""
SELECT user_id, min(date_time) AS first_time, max(date_time) AS last_time, count(*) AS point_count
FROM ({sessionize(_ON_TIME_POINTS, "user_id")}) GROUP BY user_id, session_no"""

STREAM_GAP_ALERTS = """
SELECT user_id, source_file, lag(date_time) OVER (PARTITION BY user_id, source_file ORDER BY date_time) AS gap_start,
       date_time AS gap_end, date_sub('minute', gap_start, gap_end) AS gap_minutes
FROM staged_points WHERE date_time IS NOT NULL QUALIFY gap_minutes >= 5"""

STREAM_USER_ODOMETER = f"""
SELECT user_id, count(*) AS point_count, coalesce(sum(km), 0) AS distance_km, max(date_time) AS last_time,
       last(lat ORDER BY date_time, source_file, line_no) AS last_lat,
       last(lon ORDER BY date_time, source_file, line_no) AS last_lon
FROM (SELECT *, {step_km("(PARTITION BY user_id, source_file ORDER BY line_no)")} AS km
      FROM {DISTINCT_STAGED} WHERE {IS_VALID_FIX})
GROUP BY user_id"""
