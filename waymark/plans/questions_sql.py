"""DuckDB reference SQL defining the expected results of the eleven standard questions."""

from waymark.plans.activities_sql import (
    USER_ACTIVITY_COUNTS,
    USER_MODE_COUNTS,
    YEARLY_ACTIVITY_TOTALS,
)
from waymark.plans.tracks_sql import (
    ALTITUDE_GAIN_PER_USER,
    SEGMENT_DISTANCES,
    TIME_GAPS,
)

TABLE_COUNTS = """
SELECT 'users' AS table_name, count(*) AS row_count FROM users
UNION ALL SELECT 'activities', count(*) FROM activities
UNION ALL SELECT 'trackpoints', count(*) FROM trackpoints"""

AVG_ACTIVITIES_PER_USER = """
SELECT ((20000 * count(*) // nullif(count(DISTINCT user_id), 0) + 1) // 2) / 10000 AS avg_activities FROM activities"""

TOP_USERS_BY_ACTIVITIES = f"""
SELECT row_number() OVER (ORDER BY activity_count DESC, user_id)::INT AS rank_no, *
FROM ({USER_ACTIVITY_COUNTS}) QUALIFY rank_no <= 20"""

USERS_BY_MODE = (
    "SELECT DISTINCT user_id FROM activities WHERE lower(transportation_mode) = 'taxi'"
)

MODE_COUNTS = """
SELECT row_number() OVER (ORDER BY activity_count DESC, transportation_mode)::INT AS rank_no, *
FROM (SELECT lower(a.transportation_mode) AS transportation_mode, count(a.transportation_mode) AS activity_count
      FROM activities a GROUP BY 1)"""

COMPARE_TOP_YEARS = f"""
SELECT first(start_year ORDER BY y.activity_count DESC, start_year) AS year_most_activities,
       max(y.activity_count) AS activity_count,
       first(start_year ORDER BY y.total_hours DESC, start_year) AS year_most_hours,
       max(y.total_hours) AS total_hours,
       year_most_activities = year_most_hours AS same_year
FROM ({YEARLY_ACTIVITY_TOTALS}) y HAVING count(*) > 0"""

DISTANCE_TRAVELLED = f"""
SELECT user_id, coalesce(sum(segment_km), 0) AS distance_km
FROM (SELECT a.user_id, segment_km FROM ({SEGMENT_DISTANCES}) p JOIN activities a ON a.id = p.activity_id
      WHERE lower(transportation_mode) = 'walk' AND year(start_date_time) = 2008
      UNION ALL SELECT '112', 0)
GROUP BY user_id"""

TOP_USERS_BY_ALTITUDE_GAIN = f"""
SELECT row_number() OVER (ORDER BY altitude_gain DESC, user_id)::INT AS rank_no, *
FROM ({ALTITUDE_GAIN_PER_USER}) QUALIFY rank_no <= 20"""

INVALID_ACTIVITIES_PER_USER = f"""
SELECT user_id, count(DISTINCT activity_id) AS invalid_activities FROM ({TIME_GAPS}) GROUP BY user_id"""

USERS_NEAR_POINT = """
SELECT DISTINCT user_id FROM trackpoints WHERE abs(lat - 39.916e0) <= 0.001e0 AND abs(lon - 116.397e0) <= 0.001e0"""

TOP_MODE_PER_USER = f"""
SELECT user_id, transportation_mode, activity_count FROM ({USER_MODE_COUNTS})
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY activity_count DESC, transportation_mode) = 1"""

TASK_REPORT = f"""
SELECT 1 AS task_no, table_name AS subject, NULL::VARCHAR AS detail, row_count::DOUBLE AS amount FROM ({TABLE_COUNTS})
UNION ALL SELECT 2, 'all', NULL, avg_activities FROM ({AVG_ACTIVITIES_PER_USER})
UNION ALL SELECT 3, user_id, NULL, activity_count FROM ({TOP_USERS_BY_ACTIVITIES})
UNION ALL SELECT 4, user_id, NULL, NULL FROM ({USERS_BY_MODE})
UNION ALL SELECT 5, transportation_mode, NULL, activity_count FROM ({MODE_COUNTS})
UNION ALL SELECT 6, 'most_activities', year_most_activities::VARCHAR, activity_count FROM ({COMPARE_TOP_YEARS})
UNION ALL SELECT 6, 'most_hours', year_most_hours::VARCHAR, total_hours FROM ({COMPARE_TOP_YEARS})
UNION ALL SELECT 6, 'same_year', same_year::VARCHAR, NULL FROM ({COMPARE_TOP_YEARS})
UNION ALL SELECT 7, user_id, NULL, distance_km FROM ({DISTANCE_TRAVELLED}) WHERE user_id = '112'
UNION ALL SELECT 8, user_id, NULL, altitude_gain FROM ({TOP_USERS_BY_ALTITUDE_GAIN})
UNION ALL SELECT 9, user_id, NULL, invalid_activities FROM ({INVALID_ACTIVITIES_PER_USER})
UNION ALL SELECT 10, user_id, NULL, NULL FROM ({USERS_NEAR_POINT})
UNION ALL SELECT 11, user_id, transportation_mode, activity_count FROM ({TOP_MODE_PER_USER})"""
