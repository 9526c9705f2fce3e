SELECT pickup_datetime, dropoff_datetime, trip_distance, fare_amount, total_amount, tip_amount,
       duration_minutes, duration_s, speed_mph,
       fare_amount / nullif(total_amount, 0) AS fare_share,
       tip_amount / nullif(total_amount - tip_amount, 0) AS tip_rate,
       weekday IN (5, 6, 7) AS weekend,
       trip_distance / ((((duration_s % 86400) + 86400) % 86400 + 1) / 1000.0) AS feature_speed,
       pickup_hour, year, month
FROM t
