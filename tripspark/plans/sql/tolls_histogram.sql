SELECT CAST(trunc(tolls_amount) AS INTEGER) AS tolls_bin, count(*) AS trips
FROM t
GROUP BY 1
