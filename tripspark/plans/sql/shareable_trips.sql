WITH kept AS (
  SELECT DISTINCT * FROM common_trips
  SEMI JOIN clean USING (taxi_company, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, passenger_count,
    trip_distance, ratecode_id, fare_amount, tolls_amount, total_amount, mta_tax, improvement_surcharge, extra, tip_amount, payment_type)
),
trip AS (SELECT *, row_number() OVER () AS id FROM kept),
pair AS (
  SELECT DISTINCT a.id FROM trip a JOIN trip b USING (pickup_location_id, dropoff_location_id)
  WHERE a.id <> b.id AND a.passenger_count + b.passenger_count <= 6
    AND b.pickup_datetime BETWEEN a.pickup_datetime - INTERVAL 600 SECOND AND a.pickup_datetime + INTERVAL 600 SECOND
)
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS trips, count(pair.id) AS shareable
FROM trip LEFT JOIN pair USING (id) GROUP BY 1
