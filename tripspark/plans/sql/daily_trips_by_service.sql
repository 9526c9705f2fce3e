SELECT CAST(year(date) AS INTEGER) AS year, CAST(dayofyear(date) AS INTEGER) AS day_of_year, parent,
       CAST(sum(count) AS BIGINT) AS trips
FROM ride_hail_daily
GROUP BY ALL
