SELECT CAST(year(dropoff_datetime) AS INTEGER) AS year, CAST(dayofyear(dropoff_datetime) AS INTEGER) AS day_of_year, count(*) AS trips
FROM t
GROUP BY 1, 2
