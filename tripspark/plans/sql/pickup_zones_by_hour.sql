SELECT pickup_hour, pickup_location_id, count(*) AS trips
FROM t
GROUP BY 1, 2
