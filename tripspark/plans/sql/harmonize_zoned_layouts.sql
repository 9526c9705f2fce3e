SELECT VendorID AS vendor_id, 'yellow' AS taxi_company, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, PULocationID AS pickup_location_id,
       DOLocationID AS dropoff_location_id, passenger_count, trip_distance,
       store_and_fwd_flag AS store_and_forward_flag, RatecodeID AS ratecode_id, fare_amount, tolls_amount,
       total_amount, mta_tax, improvement_surcharge, extra, tip_amount, payment_type
FROM yellow_trips_v3
UNION ALL
SELECT VendorID, 'green', lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
       passenger_count, trip_distance, store_and_fwd_flag, RatecodeID, fare_amount, tolls_amount,
       total_amount, mta_tax, improvement_surcharge, extra, tip_amount, payment_type
FROM green_trips_v3
