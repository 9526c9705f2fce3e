SELECT year, CAST(sum(mta_tax) AS DOUBLE) AS mta_tax_total
FROM t
GROUP BY 1
