"""DuckDB reference SQL defining the expected results of the raw data ingestion queries."""

from waymark.plans.questions_sql import TASK_REPORT
from waymark.plans.shared_sql import tag_points_by_cursor, matching_activity_id


def _split_data_lines(files: str, header_lines: int, separator: str) -> str:
    return f"""
    SELECT user_id, file_name, line_no, split(line, {separator}) AS f
    FROM (SELECT user_id, file_name, generate_subscripts(lines, 1) AS line_no,
                 trim(unnest(lines), ' ' || chr(9) || chr(13)) AS line
          FROM (SELECT *, split(file_text, chr(10)) AS lines FROM {files}))
    WHERE line_no > {header_lines} AND line <> ''"""


def _parse_number(expr: str) -> str:
    is_decimal = (
        rf"regexp_full_match({expr}, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')"
    )
    return f"if({is_decimal} AND isfinite(try_cast({expr} AS DOUBLE)), try_cast({expr} AS DOUBLE), NULL)"


def _parse_timestamp(expr: str, date_sep: str, datetime_sep: str) -> str:
    matches_format = rf"regexp_full_match({expr}, '\d{{4}}{date_sep}\d\d{date_sep}\d\d{datetime_sep}([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')"
    parsed = f"try_strptime({expr}, '%Y{date_sep}%m{date_sep}%d{datetime_sep}%H:%M:%S')"
    return f"if({matches_format} AND year({parsed}) > 0, {parsed}, NULL)"


SCAN_LABELED_IDS = r"""
SELECT DISTINCT regexp_replace(line_text, '\r$', '') AS id FROM labeled_ids WHERE regexp_matches(line_text, '\S')"""

SCAN_USER_DIRS = """
SELECT user_id AS id FROM user_folders
UNION SELECT user_id FROM label_files
UNION SELECT user_id FROM trajectory_files"""

FLAG_LABELED_USERS = (
    f"SELECT id, id IN ({SCAN_LABELED_IDS}) AS has_labels FROM ({SCAN_USER_DIRS})"
)

LOAD_USERS = FLAG_LABELED_USERS

_IS_OVERSIZE = "len(split(file_text, chr(10))) - 1 > 2506"
_IS_LABELED_USER = f"user_id IN ({SCAN_LABELED_IDS})"

DROP_OVERSIZE_TRAJECTORIES = (
    f"SELECT user_id, file_name FROM trajectory_files WHERE NOT {_IS_OVERSIZE}"
)

_LOG_LINES = f"""
SELECT user_id, file_name AS source_file, line_no, {_parse_number("f[1]")} AS lat, {_parse_number("f[2]")} AS lon,
       try_cast(trunc({_parse_number("f[4]")}) AS INT) AS altitude, {_parse_number("f[5]")} AS date_days,
       {_parse_timestamp("(f[6] || ',' || f[7])", "-", ",")} AS date_time,
       lat IS NULL OR lon IS NULL OR altitude IS NULL OR date_days IS NULL OR date_time IS NULL AS is_bad
FROM ({_split_data_lines(f"trajectory_files WHERE NOT {_IS_OVERSIZE}", 6, "','")})"""

_LABEL_LINES = f"""
SELECT user_id, line_no, f[3] AS transportation_mode,
       {_parse_timestamp("f[1]", "/", " ")} AS start_date_time, {_parse_timestamp("f[2]", "/", " ")} AS end_date_time,
       start_date_time IS NULL OR end_date_time IS NULL OR coalesce(length(f[3]) > 30, true) AS is_bad
FROM ({_split_data_lines("(SELECT *, 'labels.txt' AS file_name FROM label_files)", 1, "chr(9)")})"""

SCAN_TRAJECTORIES = f"""
SELECT * EXCLUDE (is_bad) FROM ({_LOG_LINES}) QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY user_id, source_file)"""

_VALID_LABELS = f"""
SELECT * EXCLUDE (is_bad) FROM ({_LABEL_LINES}) QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY user_id)"""

SCAN_ACTIVITY_LABELS = f"SELECT * FROM ({_VALID_LABELS}) WHERE {_IS_LABELED_USER}"

LOAD_ACTIVITIES = f"SELECT row_number() OVER (ORDER BY user_id, line_no) AS id, * FROM ({SCAN_ACTIVITY_LABELS})"

VALIDATE_DATASET = f"""
WITH files AS (
    SELECT user_id, 'trajectory' AS file_kind, file_name, if({_IS_OVERSIZE}, 'oversize', NULL) AS skipped
    FROM trajectory_files
    UNION ALL SELECT user_id, 'labels', 'labels.txt', if({_IS_LABELED_USER}, NULL, 'ignored') FROM label_files),
lines AS (
    SELECT user_id, 'trajectory' AS file_kind, source_file AS file_name, line_no, is_bad FROM ({_LOG_LINES})
    UNION ALL SELECT user_id, 'labels', 'labels.txt', line_no, is_bad FROM ({_LABEL_LINES}))
SELECT user_id, file_kind, file_name,
       coalesce(skipped, CASE WHEN bool_or(is_bad) THEN 'malformed' WHEN count(line_no) = 0 THEN 'empty' ELSE 'ok' END)
           AS verdict,
       if(skipped IS NULL, count(line_no), NULL) AS data_lines,
       if(skipped IS NULL, count(*) FILTER (is_bad), NULL) AS bad_lines,
       min(line_no) FILTER (is_bad AND skipped IS NULL) AS first_bad_line
FROM files LEFT JOIN lines USING (user_id, file_kind, file_name) GROUP BY user_id, file_kind, file_name, skipped"""

_NUMBERED_POINTS = f"""
SELECT log_no * 10000 + line_no AS id, p.*
FROM ({SCAN_TRAJECTORIES}) p
JOIN (SELECT user_id, file_name AS source_file, row_number() OVER (ORDER BY user_id, file_name) AS log_no
      FROM trajectory_files) USING (user_id, source_file)"""


def _with_loaded_tables(tagged_points_sql: str, query: str) -> str:
    """Wrap a query in CTEs that build the three core tables from raw data, shadowing the stored tables."""
    return f"""
    WITH users AS MATERIALIZED ({LOAD_USERS}), activities AS MATERIALIZED ({LOAD_ACTIVITIES}),
         parsed AS MATERIALIZED ({_NUMBERED_POINTS}), trackpoints AS MATERIALIZED ({tagged_points_sql})
    SELECT * FROM ({query})"""


_POINTS_TAGGED_BY_INTERVAL = (
    f"SELECT *, {matching_activity_id()} AS activity_id FROM parsed p"
)

# All trackpoints, left-joined to the user's has_labels flag and the activity's mode and time range.
ENRICHED_POINTS = """
SELECT p.id, activity_id, p.user_id, has_labels, lat, lon, altitude, date_days, date_time,
       transportation_mode, start_date_time, end_date_time
FROM trackpoints p LEFT JOIN users u ON u.id = p.user_id LEFT JOIN activities a ON a.id = p.activity_id"""

LOAD_DATASET = _with_loaded_tables(_POINTS_TAGGED_BY_INTERVAL, ENRICHED_POINTS)

LOAD_DATASET_CURSOR = _with_loaded_tables(
    tag_points_by_cursor("parsed", "activities"), ENRICHED_POINTS
)

LOAD_REPORT_DROP = _with_loaded_tables(_POINTS_TAGGED_BY_INTERVAL, TASK_REPORT)

DATABASE_LIFE_CYCLE = LOAD_REPORT_DROP

RESUME_LOAD = _with_loaded_tables(
    _POINTS_TAGGED_BY_INTERVAL,
    """SELECT user_id, source_file, count(*) AS point_count, count(activity_id) AS tagged_count,
              min(date_time) AS first_time, max(date_time) AS last_time
       FROM trackpoints GROUP BY ALL""",
)

APPEND_DATASET = f"""
WITH all_users AS MATERIALIZED (FROM users UNION ALL FROM ({LOAD_USERS}) WHERE id NOT IN (SELECT id FROM users)),
flagged AS (SELECT id FROM all_users WHERE has_labels),
all_activities AS MATERIALIZED (
    FROM activities UNION ALL BY NAME SELECT 0 AS id, * FROM ({_VALID_LABELS}) WHERE user_id IN (FROM flagged)),
all_points AS MATERIALIZED (
    SELECT user_id, activity_id FROM trackpoints
    UNION ALL
    SELECT user_id, if(user_id IN (FROM flagged), {matching_activity_id("all_activities")}, NULL) FROM ({SCAN_TRAJECTORIES}) p)
SELECT u.id AS user_id, has_labels,
       (SELECT count(*) FROM all_activities a WHERE a.user_id = u.id) AS activity_count,
       (SELECT count(*) FROM all_points p WHERE p.user_id = u.id) AS point_count,
       (SELECT count(activity_id) FROM all_points p WHERE p.user_id = u.id) AS tagged_count
FROM all_users u"""
