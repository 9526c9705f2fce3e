-- Clean trips: every kept column present (no null, no NaN), known company, zones and codes,
-- both ends in 2010-2018, clock-minute duration 0-720, and inclusive value ranges.
clean AS (
  SELECT taxi_company, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
         passenger_count, trip_distance, ratecode_id, fare_amount, tolls_amount, total_amount,
         mta_tax, improvement_surcharge, extra, tip_amount, payment_type
  FROM common_trips
  WHERE taxi_company IN ('yellow', 'green')
    AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
    AND pickup_location_id BETWEEN 1 AND 265 AND dropoff_location_id BETWEEN 1 AND 265
    AND ratecode_id BETWEEN 1 AND 6 AND payment_type BETWEEN 1 AND 6
    AND year(pickup_datetime) BETWEEN 2010 AND 2018 AND year(dropoff_datetime) BETWEEN 2010 AND 2018
    AND date_diff('minute', date_trunc('minute', pickup_datetime), date_trunc('minute', dropoff_datetime)) BETWEEN 0 AND 720
    AND passenger_count BETWEEN 1 AND 6
    AND NOT isnan(trip_distance) AND trip_distance BETWEEN 0 AND 110
    AND NOT isnan(fare_amount) AND fare_amount BETWEEN 0 AND 200
    AND NOT isnan(tolls_amount) AND tolls_amount BETWEEN 0 AND 120
    AND NOT isnan(total_amount) AND total_amount BETWEEN 0 AND 250
    AND NOT isnan(mta_tax) AND mta_tax BETWEEN 0 AND 1
    AND NOT isnan(improvement_surcharge) AND improvement_surcharge BETWEEN 0 AND 0.5
    AND NOT isnan(extra) AND extra BETWEEN 0 AND 1
    AND NOT isnan(tip_amount) AND tip_amount BETWEEN 0 AND 60
),
t AS (
  SELECT *,
         CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
         CAST(year(pickup_datetime) AS INTEGER) AS year,
         CAST(month(pickup_datetime) AS INTEGER) AS month,
         CAST(dayofyear(pickup_datetime) AS INTEGER) AS day_of_year,
         CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS weekday,
         date_diff('second', pickup_datetime, dropoff_datetime) AS duration_s,
         CAST(date_diff('minute', date_trunc('minute', pickup_datetime), date_trunc('minute', dropoff_datetime)) AS BIGINT) AS duration_minutes,
         trip_distance / nullif(date_diff('second', pickup_datetime, dropoff_datetime) / 3600.0, 0) AS speed_mph
  FROM clean
)
