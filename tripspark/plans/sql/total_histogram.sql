SELECT CAST(trunc(total_amount) AS INTEGER) AS total_bin, count(*) AS trips
FROM t
GROUP BY 1
