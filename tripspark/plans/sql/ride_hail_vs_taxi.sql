SELECT date, parent, CAST((year(date) - 2010) * 365 + dayofyear(date) AS INTEGER) AS day_index,
       CAST(sum(count) AS BIGINT) AS trips
FROM ride_hail_daily
WHERE date IS NOT NULL AND parent IS NOT NULL AND parent <> 'NA'
GROUP BY date, parent
