SELECT year, day_of_year, CAST(avg(fare_amount) AS DOUBLE) AS avg_fare
FROM t
GROUP BY 1, 2
