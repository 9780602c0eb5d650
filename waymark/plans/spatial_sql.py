"""DuckDB reference SQL defining the expected results of the grid cell, place and encounter queries."""

from waymark.plans.shared_sql import (
    USER_WINDOW,
    POINT_IN_BOX,
    IS_VALID_FIX,
    HAS_VALID_COORDS,
    IS_TAGGED_AND_TIMED,
    cell,
    haversine,
    seconds,
    sessionize,
)

DENSITY_GRID = f"""
SELECT k AS cells_per_degree, {cell("k")}, count(*) AS point_count, count(DISTINCT user_id) AS user_count
FROM trackpoints, unnest([10, 100, 1000]) AS resolutions(k) WHERE {HAS_VALID_COORDS} GROUP BY ALL"""

HOME_CELLS = f"""
WITH fixes AS (SELECT *, {cell(100)} FROM trackpoints WHERE {IS_VALID_FIX}),
ends AS (
    FROM fixes QUALIFY row_number() OVER (PARTITION BY user_id, date_time::DATE ORDER BY date_time, id) = 1
    UNION ALL
    FROM fixes QUALIFY row_number() OVER (PARTITION BY user_id, date_time::DATE ORDER BY date_time DESC, id DESC) = 1)
SELECT user_id, cell_y, cell_x, count(*) AS votes, (sum(votes) OVER (PARTITION BY user_id) // 2)::BIGINT AS day_count
FROM ends GROUP BY user_id, cell_y, cell_x
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY votes DESC, cell_y, cell_x) = 1"""

ORIGIN_DESTINATION_FLOWS = f"""
WITH journeys AS (
    SELECT activity_id AS id,
           first(cell_y ORDER BY date_time, p.id) AS from_y, first(cell_x ORDER BY date_time, p.id) AS from_x,
           last(cell_y ORDER BY date_time, p.id) AS to_y, last(cell_x ORDER BY date_time, p.id) AS to_x,
           {seconds("min(date_time)", "max(date_time)")} AS travel_s
    FROM (SELECT *, {cell(100)} FROM trackpoints WHERE {IS_VALID_FIX}) p GROUP BY activity_id HAVING count(*) >= 2)
SELECT lower(a.transportation_mode) AS transportation_mode, from_y, from_x, to_y, to_x, count(*) AS activity_count,
       count(DISTINCT user_id) AS user_count, median(travel_s)::DOUBLE AS median_s
FROM journeys JOIN activities a USING (id) WHERE a.transportation_mode IS NOT NULL GROUP BY 1, 2, 3, 4, 5"""

# Connected components: label each node with the smallest node in its component.
# Expects an edge table links(a, b) that contains both directions of every edge.
_LOWEST_CONNECTED = """
lowest(node, label) USING KEY (node) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT links.b, min(changed.label)
    FROM lowest changed JOIN links ON links.a = changed.node JOIN recurring.lowest known ON known.node = links.b
    WHERE changed.label < known.label GROUP BY links.b)"""

HOTSPOT_CLUSTERS = f"""
WITH RECURSIVE dense AS MATERIALIZED (
    SELECT *, [cell_y, cell_x] AS node
    FROM (SELECT {cell(1000)}, count(DISTINCT user_id) AS user_count FROM trackpoints WHERE {HAS_VALID_COORDS} GROUP BY ALL)
    WHERE user_count >= 3),
links AS MATERIALIZED (
    SELECT c.node AS a, d.node AS b
    FROM dense c JOIN dense d ON d.cell_y BETWEEN c.cell_y - 1 AND c.cell_y + 1 AND abs(c.cell_x - d.cell_x) <= 1),
{_LOWEST_CONNECTED}
SELECT cell_y, cell_x, user_count, label[1] AS cluster_y, label[2] AS cluster_x,
       count(*) OVER (PARTITION BY label) AS cluster_cells
FROM dense JOIN lowest USING (node)"""

# One row per cell transition, with the ID and timestamp of the first GPS fix in the origin cell.
CELL_MOVES = f"""
WITH steps AS (
    SELECT *, coalesce({seconds(f"lag(date_time) OVER {USER_WINDOW}", "date_time")} >= 300, true) AS after_gap,
           lag([cell_y, cell_x]) OVER {USER_WINDOW} <> [cell_y, cell_x] AS changed
    FROM (SELECT *, {cell(100)} FROM trackpoints WHERE {IS_VALID_FIX}))
SELECT id, date_time, [cell_y, cell_x] AS origin, lead([cell_y, cell_x]) OVER {USER_WINDOW} AS target,
       {seconds("date_time", f"lead(date_time) OVER {USER_WINDOW}")} AS move_s
FROM steps WHERE after_gap OR changed QUALIFY NOT lead(after_gap) OVER {USER_WINDOW}"""

REACHABLE_CELLS = f"""
WITH RECURSIVE costs AS MATERIALIZED (
    SELECT origin, target, list(move_s ORDER BY move_s)[(count(*) + 1) // 2] AS cost_s
    FROM ({CELL_MOVES}) GROUP BY origin, target),
reached(place, travel_s) USING KEY (place) AS (
    SELECT [3991, 11639], 0::BIGINT
    UNION ALL
    SELECT target, min(changed.travel_s + cost_s)
    FROM reached changed JOIN costs ON origin = changed.place LEFT JOIN recurring.reached known ON known.place = target
    WHERE changed.travel_s + cost_s < coalesce(known.travel_s, 1801) GROUP BY target)
SELECT place[1] AS cell_y, place[2] AS cell_x, travel_s FROM reached"""

# Spatial join of each timestamped trackpoint to every place whose bounding box contains it.
SIGHTINGS = f"""
(SELECT place_id, user_id, date_time FROM trackpoints p JOIN places b ON {POINT_IN_BOX} WHERE date_time IS NOT NULL)"""

PLACE_VISITS = f"""
SELECT place_id, user_id, min(date_time) AS arrived_at, max(date_time) AS left_at, count(*) AS point_count
FROM ({sessionize(SIGHTINGS, "place_id, user_id")}) GROUP BY place_id, user_id, session_no"""

NEAREST_PLACE = f"""
WITH ends AS MATERIALIZED (
    SELECT DISTINCT ON (activity_id) * FROM trackpoints WHERE {IS_TAGGED_AND_TIMED} AND {IS_VALID_FIX}
    ORDER BY activity_id, date_time DESC, id DESC),
centres AS MATERIALIZED (FROM places WHERE {HAS_VALID_COORDS})
SELECT DISTINCT ON (activity_id) activity_id, place_id, {haversine("p.lat", "p.lon", "b.lat", "b.lon")} AS distance_km
FROM ends p, centres b ORDER BY activity_id, distance_km, place_id"""

RANK_PLACES_AND_USERS = f"""
WITH RECURSIVE weights AS MATERIALIZED (
    SELECT user_id, place_id, count(DISTINCT date_time::DATE) AS weight FROM {SIGHTINGS} GROUP BY ALL),
links AS MATERIALIZED (
    SELECT 'user ' || user_id AS giver, 'place ' || place_id AS taker, NULL::VARCHAR AS user_id, place_id, weight
    FROM weights
    UNION ALL SELECT 'place ' || place_id, 'user ' || user_id, user_id, NULL, weight FROM weights),
scores AS (
    SELECT DISTINCT 0 AS turn, 'user ' || user_id AS node, user_id, NULL::BIGINT AS place_id, 1e0 AS score FROM weights
    UNION ALL
    SELECT turn + 1, taker, l.user_id, l.place_id, sum(weight * score) / sum(sum(weight * score)) OVER ()
    FROM scores JOIN links l ON giver = node WHERE turn < 40 GROUP BY turn, taker, l.user_id, l.place_id)
SELECT if(turn = 40, 'user', 'place') AS node_kind, user_id, place_id, score FROM scores WHERE turn >= 39"""

FREQUENT_PLACE_SETS = f"""
WITH RECURSIVE visits AS MATERIALIZED (SELECT DISTINCT user_id, date_time::DATE AS day, place_id FROM {SIGHTINGS}),
outings AS (SELECT count(DISTINCT (user_id, day)) AS total FROM visits),
subsets AS (
    SELECT user_id, day, [place_id] AS place_ids FROM visits
    UNION ALL
    SELECT user_id, day, list_append(place_ids, place_id) FROM subsets JOIN visits USING (user_id, day)
    WHERE place_id > place_ids[-1] AND len(place_ids) < 4)
SELECT place_ids, count(*) AS outing_count, count(*) / total AS support
FROM subsets, outings WHERE len(place_ids) >= 2 GROUP BY place_ids, total HAVING count(*) >= greatest(3, total / 200)"""

USER_ENCOUNTERS = f"""
WITH fixes AS MATERIALIZED (SELECT *, floor(epoch(date_time) / 60) AS minute FROM trackpoints WHERE {IS_VALID_FIX}),
meetings AS (
    SELECT a.user_id AS user_a, b.user_id AS user_b, least(a.date_time, b.date_time) AS met_at
    FROM fixes a JOIN (SELECT *, minute + unnest([-1, 0, 1]) AS near FROM fixes) b ON a.minute = b.near
    WHERE a.user_id < b.user_id AND abs({seconds("a.date_time", "b.date_time")}) <= 60
      AND {haversine("a.lat", "a.lon", "b.lat", "b.lon")} <= 0.1)
SELECT user_a, user_b, count(*) AS point_pairs, count(DISTINCT met_at::DATE) AS day_count,
       min(met_at) AS first_time, max(met_at) AS last_time
FROM meetings GROUP BY ALL"""

COMPANION_GROUPS = f"""
WITH RECURSIVE pairs AS MATERIALIZED ({USER_ENCOUNTERS}),
links AS MATERIALIZED (SELECT user_a AS a, user_b AS b FROM pairs UNION ALL SELECT user_b, user_a FROM pairs),
{_LOWEST_CONNECTED}
SELECT node AS user_id, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size FROM lowest"""
