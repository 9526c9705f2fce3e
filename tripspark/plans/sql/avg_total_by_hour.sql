SELECT pickup_hour, CAST(avg(total_amount) AS DOUBLE) AS avg_total
FROM t
GROUP BY 1
