SELECT CAST(trunc(mta_tax) AS INTEGER) AS mta_tax_bin, count(*) AS trips
FROM t
GROUP BY 1
