SELECT pickup_location_id, CAST(avg(trip_distance) AS DOUBLE) AS avg_distance
FROM t
GROUP BY 1
