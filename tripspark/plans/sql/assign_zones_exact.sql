-- Brute force: every valid projected point against every non-horizontal ring edge; a zone
-- holds the point when the rightward ray crosses its edges an odd number of times.
WITH k AS (
  SELECT sqrt(2 * f - f * f) AS e, radians(40 + 40 / 60.0) AS p1, radians(41 + 2 / 60.0) AS p2,
         radians(40 + 10 / 60.0) AS p0, 6378137.0 AS a, 0.3048006096012192 AS ft
  FROM (SELECT 1 / 298.257222101 AS f)
),
mt AS (
  SELECT *, cos(p1) / sqrt(1 - pow(e * sin(p1), 2)) AS m1, cos(p2) / sqrt(1 - pow(e * sin(p2), 2)) AS m2,
         tan(pi() / 4 - p1 / 2) / pow((1 - e * sin(p1)) / (1 + e * sin(p1)), e / 2) AS t1,
         tan(pi() / 4 - p2 / 2) / pow((1 - e * sin(p2)) / (1 + e * sin(p2)), e / 2) AS t2,
         tan(pi() / 4 - p0 / 2) / pow((1 - e * sin(p0)) / (1 + e * sin(p0)), e / 2) AS t0
  FROM k
),
c AS (SELECT *, (ln(m1) - ln(m2)) / (ln(t1) - ln(t2)) AS n FROM mt),
c2 AS (SELECT *, a * m1 / (n * pow(t1, n)) AS af FROM c),
pts AS (
  SELECT DISTINCT longitude, latitude FROM (
    SELECT pickup_longitude AS longitude, pickup_latitude AS latitude FROM yellow_trips_v2
    UNION ALL SELECT dropoff_longitude, dropoff_latitude FROM yellow_trips_v2)
),
valid AS (
  SELECT * FROM pts
  WHERE longitude IS NOT NULL AND latitude IS NOT NULL
    AND longitude > -180 AND longitude < 180 AND latitude > -90 AND latitude < 90
),
r AS (
  SELECT longitude, latitude, c2.*,
         af * pow(tan(pi() / 4 - radians(latitude) / 2)
                  / pow((1 - e * sin(radians(latitude))) / (1 + e * sin(radians(latitude))), e / 2), n) AS rho,
         n * radians(longitude + 74) AS theta
  FROM valid, c2
),
xy AS (
  SELECT longitude, latitude, 984250 + rho * sin(theta) / ft AS px, (af * pow(t0, n) - rho * cos(theta)) / ft AS py
  FROM r
),
v AS (SELECT DISTINCT location_id, ring, seq, x, y FROM zone_vertices),
edges AS (
  SELECT location_id, x AS x1, y AS y1,
         coalesce(lead(x) OVER w, first_value(x) OVER w) AS x2,
         coalesce(lead(y) OVER w, first_value(y) OVER w) AS y2
  FROM v WINDOW w AS (PARTITION BY location_id, ring ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
hits AS (
  SELECT xy.longitude, xy.latitude, edges.location_id
  FROM xy JOIN edges ON (edges.y1 > xy.py) <> (edges.y2 > xy.py)
  WHERE xy.px < edges.x1 + (xy.py - edges.y1) * (edges.x2 - edges.x1) / (edges.y2 - edges.y1)
),
inside AS (
  SELECT longitude, latitude, min(location_id) AS location_id FROM (
    SELECT longitude, latitude, location_id FROM hits GROUP BY ALL HAVING count(*) % 2 = 1)
  GROUP BY ALL
)
SELECT pts.longitude, pts.latitude, CAST(coalesce(inside.location_id, -1) AS INTEGER) AS location_id
FROM pts LEFT JOIN inside
  ON pts.longitude IS NOT DISTINCT FROM inside.longitude AND pts.latitude IS NOT DISTINCT FROM inside.latitude
