SELECT CAST(trunc(trip_distance) AS INTEGER) AS distance_bin, count(*) AS trips
FROM t
GROUP BY 1
