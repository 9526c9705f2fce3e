SELECT year, day_of_year, count(*) AS trips
FROM t
GROUP BY 1, 2
