WITH m AS (
  SELECT pickup_location_id,
         CAST(count(*) AS DOUBLE) AS activity,
         avg(trip_distance) AS distance,
         avg(duration_s) AS duration,
         avg(CASE WHEN speed_mph < 60 THEN speed_mph END) AS speed,
         avg(total_amount) AS total
  FROM t GROUP BY 1
),
q AS (
  SELECT quantile_cont(activity, 0.25) AS a1, quantile_cont(activity, 0.75) AS a3,
         quantile_cont(distance, 0.25) AS d1, quantile_cont(distance, 0.75) AS d3,
         quantile_cont(duration, 0.25) AS u1, quantile_cont(duration, 0.75) AS u3,
         quantile_cont(speed, 0.25) AS s1, quantile_cont(speed, 0.75) AS s3,
         quantile_cont(total, 0.25) AS t1, quantile_cont(total, 0.75) AS t3
  FROM m
),
l AS (
  SELECT pickup_location_id,
         CASE WHEN activity IS NULL THEN NULL WHEN activity < a1 THEN 'LOW' WHEN activity < a3 THEN 'MEDIUM' ELSE 'HIGH' END AS activity_level,
         CASE WHEN distance IS NULL THEN NULL WHEN distance < d1 THEN 'LOW' WHEN distance < d3 THEN 'MEDIUM' ELSE 'HIGH' END AS distance_level,
         CASE WHEN duration IS NULL THEN NULL WHEN duration < u1 THEN 'LOW' WHEN duration < u3 THEN 'MEDIUM' ELSE 'HIGH' END AS duration_level,
         CASE WHEN speed IS NULL THEN NULL WHEN speed < s1 THEN 'LOW' WHEN speed < s3 THEN 'MEDIUM' ELSE 'HIGH' END AS speed_level,
         CASE WHEN total IS NULL THEN NULL WHEN total < t1 THEN 'LOW' WHEN total < t3 THEN 'MEDIUM' ELSE 'HIGH' END AS total_level
  FROM m, q
)
SELECT CAST(z.location_id AS BIGINT) AS location_id, z.borough, z.zone, l.activity_level, l.distance_level,
       l.duration_level, l.speed_level, l.total_level
FROM taxi_zones z LEFT JOIN l ON z.location_id = l.pickup_location_id
