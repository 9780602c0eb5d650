"""DuckDB SQL fragments shared by the reference queries. They favour readability over performance."""

HAS_VALID_COORDS = "abs(lat) <= 90 AND abs(lon) <= 180"
IS_VALID_FIX = f"date_time IS NOT NULL AND {HAS_VALID_COORDS}"
IS_TAGGED_AND_TIMED = "activity_id IS NOT NULL AND date_time IS NOT NULL"
ACTIVITY_WINDOW = "(PARTITION BY activity_id ORDER BY date_time NULLS FIRST, id)"
USER_WINDOW = "(PARTITION BY user_id ORDER BY date_time, id)"

# Join conditions. They expect the table aliases p (point), a (activity) and b (place).
ACTIVITY_CONTAINS_POINT = "a.user_id = p.user_id AND a.start_date_time <= p.date_time AND p.date_time < a.end_date_time"
POINT_IN_BOX = "abs(p.lat - b.lat) <= b.tolerance_deg AND abs(p.lon - b.lon) <= b.tolerance_deg AND NOT isnan(tolerance_deg)"

DISTINCT_STAGED = "(SELECT DISTINCT * FROM staged_points)"


def seconds(start: str, end: str) -> str:
    return f"date_sub('second', {start}, {end})"


def cell(cells_per_degree: int | str) -> str:
    return f"floor(lat * {cells_per_degree})::INT AS cell_y, floor(lon * {cells_per_degree})::INT AS cell_x"


def haversine(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    return f"""(CASE WHEN {lat_a} + {lat_b} IS NOT NULL THEN 2 * 6371 * asin(sqrt(least(1, greatest(0,
        pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2))))) END)"""


def step_km(window: str) -> str:
    return haversine(f"lag(lat) OVER {window}", f"lag(lon) OVER {window}", "lat", "lon")


def matching_activity_id(activities_table: str = "activities") -> str:
    """Build a correlated subquery for the ID of the earliest activity that contains the point aliased as ``p``."""
    return f"(SELECT first(a.id ORDER BY a.start_date_time, a.id) FROM {activities_table} a WHERE {ACTIVITY_CONTAINS_POINT})"


def tag_points_by_cursor(points_table: str, activities_table: str) -> str:
    """Build a recursive query that adds ``activity_id`` and ``is_stale`` using a line-by-line activity cursor."""
    return f"""
    WITH RECURSIVE queue AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY start_date_time, id) AS place
        FROM {activities_table} WHERE start_date_time IS NOT NULL AND end_date_time IS NOT NULL),
    steps AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY user_id, source_file ORDER BY line_no) AS step FROM {points_table}),
    walk AS (
        SELECT DISTINCT user_id, source_file, 0::BIGINT AS step, 1::BIGINT AS place FROM steps
        UNION ALL
        SELECT w.user_id, w.source_file, p.step,
               w.place + CASE WHEN p.date_time IS NULL OR a.id IS NULL OR a.start_date_time > p.date_time THEN 0
                              WHEN a.end_date_time > p.date_time THEN 0 ELSE 1 END
        FROM walk w
        JOIN steps p ON p.user_id = w.user_id AND p.source_file = w.source_file AND p.step = w.step + 1
        LEFT JOIN queue a ON a.user_id = w.user_id AND a.place = w.place)
    SELECT p.* EXCLUDE (step), a.id AS activity_id, coalesce(a.end_date_time <= p.date_time, false) AS is_stale
    FROM steps p JOIN walk w USING (user_id, source_file, step)
    LEFT JOIN queue a ON a.user_id = p.user_id AND a.place = w.place AND a.start_date_time <= p.date_time"""


def sessionize(points_table: str, partition_keys: str) -> str:
    """Build a query that adds ``session_no``, starting a new session after each gap of five minutes or more."""
    return f"""
    SELECT *, sum(opens) OVER (PARTITION BY {partition_keys} ORDER BY date_time)::BIGINT AS session_no
    FROM (SELECT *, coalesce({seconds("lag(date_time) OVER w", "date_time")} >= 300, true)::INT AS opens
          FROM {points_table} WINDOW w AS (PARTITION BY {partition_keys} ORDER BY date_time))"""
