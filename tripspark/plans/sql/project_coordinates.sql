-- Lambert conformal conic (GRS80; parallels 40°40' and 41°02'; origin 40°10'N 74°W;
-- false easting 984250 US survey feet), constants derived in the first CTEs.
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
c AS (
  SELECT *, (ln(m1) - ln(m2)) / (ln(t1) - ln(t2)) AS n FROM mt
),
c2 AS (SELECT *, a * m1 / (n * pow(t1, n)) AS af FROM c),
pts AS (
  SELECT DISTINCT longitude, latitude FROM (
    SELECT pickup_longitude AS longitude, pickup_latitude AS latitude FROM yellow_trips_v1
    UNION ALL SELECT dropoff_longitude, dropoff_latitude FROM yellow_trips_v1)
  WHERE longitude IS NOT NULL AND latitude IS NOT NULL
    AND longitude > -180 AND longitude < 180 AND latitude > -90 AND latitude < 90
),
r AS (
  SELECT longitude, latitude, c2.*,
         af * pow(tan(pi() / 4 - radians(latitude) / 2)
                  / pow((1 - e * sin(radians(latitude))) / (1 + e * sin(radians(latitude))), e / 2), n) AS rho,
         n * radians(longitude + 74) AS theta
  FROM pts, c2
)
SELECT longitude, latitude, 984250 + rho * sin(theta) / ft AS x,
       (af * pow(t0, n) - rho * cos(theta)) / ft AS y
FROM r
