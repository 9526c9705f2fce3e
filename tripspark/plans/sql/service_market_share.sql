WITH counted AS (
  SELECT year, month, 'taxi' AS kind, taxi_company AS service, count(*) AS trips FROM t GROUP BY 1, 2, 4
  UNION ALL
  SELECT CAST(year(date) AS INTEGER), CAST(month(date) AS INTEGER), 'ride_hail', parent, CAST(sum("count") AS BIGINT)
  FROM ride_hail_daily WHERE parent <> 'NA' AND "count" IS NOT NULL GROUP BY 1, 2, 4
)
SELECT year, month, kind, service, trips,
       trips / nullif(CAST(sum(trips) OVER (PARTITION BY year, month) AS DOUBLE), 0) AS share
FROM counted
