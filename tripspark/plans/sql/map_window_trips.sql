SELECT 'yellow_trips_v1' AS layout, pickup_datetime AS pickup_datetime, dropoff_datetime AS dropoff_datetime, pickup_longitude, pickup_latitude,
       dropoff_longitude, dropoff_latitude, passenger_count, trip_distance, total_amount
FROM yellow_trips_v1 WHERE pickup_longitude BETWEEN -73.99 AND -73.97 AND pickup_latitude BETWEEN 40.75 AND 40.77
UNION ALL
SELECT 'yellow_trips_v2' AS layout, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime, pickup_longitude, pickup_latitude,
       dropoff_longitude, dropoff_latitude, passenger_count, trip_distance, total_amount
FROM yellow_trips_v2 WHERE pickup_longitude BETWEEN -73.99 AND -73.97 AND pickup_latitude BETWEEN 40.75 AND 40.77
UNION ALL
SELECT 'green_trips_v1' AS layout, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime, pickup_longitude, pickup_latitude,
       dropoff_longitude, dropoff_latitude, passenger_count, trip_distance, total_amount
FROM green_trips_v1 WHERE pickup_longitude BETWEEN -73.99 AND -73.97 AND pickup_latitude BETWEEN 40.75 AND 40.77
UNION ALL
SELECT 'green_trips_v2' AS layout, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime, pickup_longitude, pickup_latitude,
       dropoff_longitude, dropoff_latitude, passenger_count, trip_distance, total_amount
FROM green_trips_v2 WHERE pickup_longitude BETWEEN -73.99 AND -73.97 AND pickup_latitude BETWEEN 40.75 AND 40.77
