SELECT pickup_hour, CAST(avg(extra) AS DOUBLE) AS avg_extra
FROM t
GROUP BY 1
