SELECT year, payment_type, count(*) AS trips
FROM t
GROUP BY 1, 2
