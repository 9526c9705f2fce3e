SELECT passenger_count, taxi_company, year, count(*) AS trips
FROM t
GROUP BY 1, 2, 3
