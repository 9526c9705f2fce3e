SELECT year, CAST(sum(total_amount) AS DOUBLE) AS revenue
FROM t
GROUP BY 1
