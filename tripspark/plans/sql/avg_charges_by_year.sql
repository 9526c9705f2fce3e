SELECT year, CAST(avg(extra) AS DOUBLE) AS avg_extra, CAST(avg(improvement_surcharge) AS DOUBLE) AS avg_improvement_surcharge, CAST(avg(tolls_amount) AS DOUBLE) AS avg_tolls, CAST(avg(fare_amount) AS DOUBLE) AS avg_fare, CAST(avg(tip_amount) AS DOUBLE) AS avg_tip
FROM t
GROUP BY 1
