SELECT CAST(trunc(extra) AS INTEGER) AS extra_bin, count(*) AS trips
FROM t
GROUP BY 1
