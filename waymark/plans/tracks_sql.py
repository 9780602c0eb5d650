"""DuckDB reference queries for the expected results of the queries over time-ordered trackpoints."""

from waymark.plans.shared_sql import (
    ACTIVITY_WINDOW,
    USER_WINDOW,
    DISTINCT_STAGED,
    IS_VALID_FIX,
    IS_TAGGED_AND_TIMED,
    tag_points_by_cursor,
    haversine,
    matching_activity_id,
    seconds,
    sessionize,
    step_km,
)

ASSIGN_ACTIVITY = f"""
SELECT user_id, source_file, line_no, date_time, {matching_activity_id()} AS activity_id FROM {DISTINCT_STAGED} p"""

ASSIGN_ACTIVITY_CURSOR = f"""
SELECT user_id, source_file, line_no, activity_id, is_stale FROM ({tag_points_by_cursor(DISTINCT_STAGED, "activities")})"""

VALID_ALTITUDE_POINTS = "SELECT * FROM trackpoints WHERE altitude <> -777"

LABELED_POINTS = f"""
SELECT id, user_id, activity_id, date_time, row_number() OVER {ACTIVITY_WINDOW} AS seq_no
FROM trackpoints WHERE activity_id IS NOT NULL"""

NEXT_POINT = f"""
SELECT id, user_id, activity_id, date_time, lead(date_time) OVER {ACTIVITY_WINDOW} AS next_date_time,
       next_date_time IS NOT NULL AS has_next
FROM trackpoints WHERE {IS_TAGGED_AND_TIMED}"""

SEGMENT_DISTANCES = f"""
SELECT id, user_id, activity_id, date_time, {step_km(ACTIVITY_WINDOW)} AS segment_km
FROM trackpoints WHERE {IS_TAGGED_AND_TIMED} AND isfinite(lat) AND isfinite(lon)"""

ALTITUDE_STEPS = f"""
SELECT id, user_id, activity_id, altitude, greatest(altitude::BIGINT - lag(altitude) OVER {ACTIVITY_WINDOW}, 0) AS gain
FROM trackpoints WHERE {IS_TAGGED_AND_TIMED} AND altitude <> -777"""

_TIME_STEPS = f"""
SELECT id, user_id, activity_id, date_time, lag(date_time) OVER {ACTIVITY_WINDOW} AS prev_date_time,
       {seconds("prev_date_time", "date_time")} AS step_s
FROM trackpoints WHERE {IS_TAGGED_AND_TIMED}"""

TIME_GAPS = f"SELECT * EXCLUDE (step_s), step_s // 60 AS gap_minutes FROM ({_TIME_STEPS}) WHERE step_s >= 300"

USERS_WITH_GAPS = f"SELECT DISTINCT user_id FROM ({TIME_GAPS})"

ACTIVITY_POINTS = """
SELECT p.* EXCLUDE (date_days), transportation_mode, start_date_time
FROM trackpoints p JOIN activities a ON a.id = p.activity_id
WHERE lower(transportation_mode) = 'walk' AND year(start_date_time) = 2008"""

ALTITUDE_GAIN_PER_USER = f"""
SELECT u.id AS user_id, coalesce(sum(gain), 0)::BIGINT AS altitude_gain
FROM users u
LEFT JOIN activities a ON a.user_id = u.id AND lower(transportation_mode) = 'walk'
LEFT JOIN ({ALTITUDE_STEPS}) p ON p.activity_id = a.id
GROUP BY u.id"""

ACTIVITY_SUMMARY = f"""
SELECT a.id AS activity_id, user_id, lower(transportation_mode) AS transportation_mode,
       {seconds("start_date_time", "end_date_time")} AS duration_s,
       (SELECT count(*) FROM ({_TIME_STEPS}) p WHERE p.activity_id = a.id) AS point_count,
       (SELECT coalesce(sum(segment_km), 0) FROM ({SEGMENT_DISTANCES}) p WHERE p.activity_id = a.id) AS distance_km,
       (SELECT coalesce(sum(gain), 0)::BIGINT FROM ({ALTITUDE_STEPS}) p WHERE p.activity_id = a.id) AS altitude_gain,
       max_gap_s, coalesce(max_gap_s < 300, true) AS is_valid
FROM activities a
LEFT JOIN (SELECT activity_id AS id, max(step_s) AS max_gap_s FROM ({_TIME_STEPS}) GROUP BY 1) USING (id)"""

_DATED_SUMMARY = f"""
SELECT s.*, year(start_date_time)::INT AS start_year
FROM ({ACTIVITY_SUMMARY}) s JOIN activities a ON a.id = s.activity_id
WHERE a.transportation_mode IS NOT NULL AND start_date_time IS NOT NULL"""

DISTANCE_ROLLUP = f"""
SELECT CASE grouping(transportation_mode, start_year, user_id)
           WHEN 0 THEN 'user' WHEN 1 THEN 'year' WHEN 3 THEN 'mode' ELSE 'all' END AS grain,
       transportation_mode, start_year, user_id, count(*) AS activity_count, sum(distance_km) AS distance_km
FROM ({_DATED_SUMMARY}) GROUP BY ROLLUP (transportation_mode, start_year, user_id) HAVING count(*) > 0"""

YEARLY_LEADERBOARD = f"""
SELECT transportation_mode, start_year,
       row_number() OVER (PARTITION BY transportation_mode, start_year ORDER BY total_km DESC, user_id)::INT AS rank_no,
       user_id, activity_count, total_km AS distance_km
FROM (SELECT transportation_mode, start_year, user_id, count(*) AS activity_count, sum(distance_km) AS total_km
      FROM ({_DATED_SUMMARY}) WHERE is_valid AND distance_km > 0 GROUP BY ALL)
QUALIFY rank_no <= 20"""

FASTEST_KILOMETRE = f"""
WITH along AS (
    SELECT activity_id, date_time, sum(coalesce(km, 0)) OVER {ACTIVITY_WINDOW} AS at_km
    FROM (SELECT *, {step_km(ACTIVITY_WINDOW)} AS km FROM trackpoints WHERE {IS_TAGGED_AND_TIMED} AND {IS_VALID_FIX}))
SELECT DISTINCT ON (a.activity_id)
       a.activity_id, {seconds("a.date_time", "b.date_time")} AS best_s, a.date_time AS from_time
FROM along a JOIN along b ON a.activity_id = b.activity_id AND b.at_km - a.at_km >= 1
ORDER BY a.activity_id, best_s, from_time"""

_TRIP_POINTS = sessionize(f"(FROM trackpoints WHERE {IS_VALID_FIX})", "user_id")

SPLIT_TRIPS = f"""
SELECT user_id, session_no AS trip_no, min(date_time) AS first_time, max(date_time) AS last_time,
       count(*) AS point_count, count(activity_id) AS tagged_count, coalesce(sum(km), 0) AS distance_km
FROM (SELECT *, {step_km("(PARTITION BY user_id, session_no ORDER BY date_time, id)")} AS km FROM ({_TRIP_POINTS}))
GROUP BY user_id, session_no"""

ACTIVE_DAY_STREAKS = """
WITH days AS (SELECT DISTINCT user_id, date_time::DATE AS day FROM trackpoints WHERE date_time IS NOT NULL),
firsts AS (FROM days d ANTI JOIN days e ON e.user_id = d.user_id AND e.day = d.day - 1),
streaks AS (
    SELECT d.user_id, f.day AS first_day, count(*) AS length
    FROM days d ASOF JOIN firsts f ON d.user_id = f.user_id AND d.day >= f.day GROUP BY ALL)
SELECT user_id, sum(length)::BIGINT AS active_days, count(*) AS streak_count, max(length) AS longest_days,
       first(first_day ORDER BY length DESC, first_day) AS longest_start
FROM streaks GROUP BY user_id"""


def _speed_kmh(start: str, end: str) -> str:
    distance = haversine(f"{start}.lat", f"{start}.lon", f"{end}.lat", f"{end}.lon")
    return f"{distance} * 3600 / greatest({seconds(f'{start}.date_time', f'{end}.date_time')}, 1)"


_NUMBERED_FIXES = f"SELECT *, row_number() OVER {USER_WINDOW} AS n FROM trackpoints WHERE {IS_VALID_FIX}"

SPEED_SPIKES = f"""
WITH fixes AS MATERIALIZED ({_NUMBERED_FIXES})
SELECT b.id, b.user_id, b.date_time, {_speed_kmh("a", "b")} AS in_kmh, {_speed_kmh("b", "c")} AS out_kmh
FROM fixes b
JOIN fixes a ON a.user_id = b.user_id AND a.n = b.n - 1
JOIN fixes c ON c.user_id = b.user_id AND c.n = b.n + 1
WHERE in_kmh > 300 AND out_kmh > 300 AND {_speed_kmh("a", "c")} <= 300"""

STAY_POINTS = f"""
WITH RECURSIVE fixes AS MATERIALIZED ({_NUMBERED_FIXES}),
walk AS (
    SELECT user_id, n, date_time, {{'n': n, 'lat': lat, 'lon': lon}} AS anchor FROM fixes WHERE n = 1
    UNION ALL
    SELECT p.user_id, p.n, p.date_time,
           CASE WHEN {haversine("anchor.lat", "anchor.lon", "p.lat", "p.lon")} <= 0.2
                     AND {seconds("w.date_time", "p.date_time")} < 3600
                THEN anchor ELSE {{'n': p.n, 'lat': p.lat, 'lon': p.lon}} END
    FROM walk w JOIN fixes p ON p.user_id = w.user_id AND p.n = w.n + 1)
SELECT user_id, min(date_time) AS arrived_at, max(date_time) AS left_at, anchor.lat AS lat, anchor.lon AS lon,
       count(*) AS point_count
FROM walk GROUP BY user_id, anchor HAVING {seconds("arrived_at", "left_at")} >= 1200"""
