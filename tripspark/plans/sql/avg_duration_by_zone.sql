SELECT pickup_location_id, CAST(avg(duration_s) AS DOUBLE) AS avg_duration_s
FROM t
GROUP BY 1
