SELECT pickup_hour, dropoff_location_id, count(*) AS trips
FROM t
GROUP BY 1, 2
