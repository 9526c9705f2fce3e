SELECT CAST(trunc(improvement_surcharge) AS INTEGER) AS surcharge_bin, count(*) AS trips
FROM t
GROUP BY 1
