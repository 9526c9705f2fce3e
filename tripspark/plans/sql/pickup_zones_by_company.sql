SELECT pickup_location_id, taxi_company, count(*) AS trips
FROM t
GROUP BY 1, 2
