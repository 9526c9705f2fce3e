SELECT CAST(trunc(tip_amount) AS INTEGER) AS tip_bin, count(*) AS trips
FROM t
WHERE payment_type = 1
GROUP BY 1
