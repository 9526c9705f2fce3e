SELECT year, CAST(sum(improvement_surcharge) AS DOUBLE) AS surcharge_total
FROM t
GROUP BY 1
