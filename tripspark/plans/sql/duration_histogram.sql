SELECT duration_minutes, count(*) AS trips
FROM t
GROUP BY 1
