SELECT pickup_hour, CAST(avg(speed_mph) AS DOUBLE) AS avg_speed_mph
FROM t
GROUP BY 1
