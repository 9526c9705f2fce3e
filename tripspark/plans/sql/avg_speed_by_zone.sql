SELECT pickup_location_id, CAST(avg(speed_mph) AS DOUBLE) AS avg_speed_mph
FROM t
WHERE speed_mph < 60
GROUP BY 1
