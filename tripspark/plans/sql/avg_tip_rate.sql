SELECT CAST(avg(tip_amount / nullif(total_amount - tip_amount, 0)) AS DOUBLE) AS avg_tip_rate
FROM t
WHERE payment_type = 1
