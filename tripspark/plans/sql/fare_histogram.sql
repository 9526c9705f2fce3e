SELECT CAST(trunc(fare_amount) AS INTEGER) AS fare_bin, count(*) AS trips
FROM t
GROUP BY 1
