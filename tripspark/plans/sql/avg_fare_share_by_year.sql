SELECT year, CAST(avg(fare_amount / nullif(total_amount, 0)) AS DOUBLE) AS avg_fare_share
FROM t
GROUP BY 1
