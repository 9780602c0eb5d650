"""DuckDB reference SQL defining the expected results of the user and activity queries."""

from waymark.plans.shared_sql import seconds

SCAN_USERS = "SELECT * FROM users"

LABELED_USERS = "SELECT * FROM users WHERE has_labels"

USER_ACTIVITY_COUNTS = (
    "SELECT user_id, count(*) AS activity_count FROM activities GROUP BY user_id"
)

USER_MODE_COUNTS = """
SELECT user_id, lower(a.transportation_mode) AS transportation_mode, count(a.transportation_mode) AS activity_count,
       sum(count(*)) OVER (PARTITION BY user_id)::BIGINT AS user_activity_count
FROM activities a WHERE user_id IN (SELECT id FROM users) GROUP BY 1, 2"""

YEARLY_ACTIVITY_TOTALS = """
SELECT year(start_date_time)::INT AS start_year, count(*) AS activity_count,
       coalesce(sum(date_sub('hour', start_date_time, end_date_time)), 0)::BIGINT AS total_hours
FROM activities WHERE start_date_time IS NOT NULL GROUP BY 1"""

ACTIVITIES_PER_YEAR = (
    f"SELECT start_year, activity_count FROM ({YEARLY_ACTIVITY_TOTALS})"
)

HOURS_PER_YEAR = f"SELECT start_year, total_hours FROM ({YEARLY_ACTIVITY_TOTALS})"

TOP_YEAR_BY_ACTIVITIES = (
    f"{ACTIVITIES_PER_YEAR} ORDER BY activity_count DESC, start_year LIMIT 1"
)

TOP_YEAR_BY_HOURS = f"{HOURS_PER_YEAR} ORDER BY total_hours DESC, start_year LIMIT 1"

MONTHLY_MODE_SHARE = """
WITH counts AS (
    SELECT date_trunc('month', start_date_time)::DATE AS month_start,
           lower(a.transportation_mode) AS transportation_mode,
           count(*) AS activity_count, count(DISTINCT user_id) AS user_count
    FROM activities a WHERE a.transportation_mode IS NOT NULL AND start_date_time IS NOT NULL GROUP BY 1, 2),
shares AS (SELECT *, activity_count / sum(activity_count) OVER (PARTITION BY month_start) AS mode_share FROM counts)
SELECT *, (SELECT sum(if(b.transportation_mode = s.transportation_mode, b.mode_share, 0))
           FROM shares b WHERE b.month_start + INTERVAL 1 MONTH = s.month_start) AS prev_share
FROM shares s"""

MODE_TIME_BY_HOUR = f"""
WITH pieces AS (
    SELECT id, lower(transportation_mode) AS mode, h,
           {seconds("greatest(h, start_date_time)", "least(h + INTERVAL 1 HOUR, end_date_time)")} AS piece_s
    FROM activities, unnest(range(date_trunc('hour', start_date_time), end_date_time, INTERVAL 1 HOUR)) AS hours(h)
    WHERE transportation_mode IS NOT NULL AND start_date_time < end_date_time)
SELECT mode AS transportation_mode, isodow(h)::INT AS weekday_no, hour(h)::INT AS hour_of_day,
       sum(piece_s)::BIGINT AS total_s, count(DISTINCT id) AS activity_count
FROM pieces GROUP BY ALL"""

ACTIVITIES_FOR_USER = """
SELECT id, user_id, row_number() OVER (PARTITION BY user_id ORDER BY start_date_time NULLS FIRST, id) AS seq_no,
       transportation_mode, start_date_time, end_date_time
FROM activities"""

ACTIVITY_AT_TIMESTAMP = """
SELECT probe_id, min(a.id) AS activity_id, min(a.id) FILTER (a.user_id = p.user_id) AS own_activity_id
FROM time_probes p LEFT JOIN activities a ON probe_time BETWEEN start_date_time AND end_date_time
GROUP BY probe_id"""

OVERLAPPING_ACTIVITIES = f"""
SELECT a.id AS id_a, b.id AS id_b, a.user_id,
       {seconds("greatest(a.start_date_time, b.start_date_time)", "least(a.end_date_time, b.end_date_time)")}
           AS overlap_s,
       coalesce(lower(a.transportation_mode) = lower(b.transportation_mode), false) AS same_mode
FROM activities a JOIN activities b ON a.user_id = b.user_id AND a.id < b.id
WHERE a.start_date_time < a.end_date_time AND b.start_date_time < b.end_date_time AND overlap_s > 0"""

MODE_TRANSITIONS = f"""
WITH legs AS (
    SELECT DISTINCT user_id, lower(transportation_mode) AS mode, start_date_time, end_date_time
    FROM activities WHERE transportation_mode IS NOT NULL AND start_date_time < end_date_time),
changes AS (
    SELECT user_id, lag(mode) OVER w AS from_mode, mode AS to_mode,
           {seconds("lag(end_date_time) OVER w", "start_date_time")} AS wait_s
    FROM legs WINDOW w AS (PARTITION BY user_id ORDER BY start_date_time, end_date_time, mode))
SELECT from_mode, to_mode, count(*) AS transfer_count, count(DISTINCT user_id) AS user_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_mode) AS from_share
FROM changes WHERE wait_s < 300 GROUP BY from_mode, to_mode"""
