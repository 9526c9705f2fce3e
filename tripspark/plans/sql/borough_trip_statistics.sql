WITH v AS (
  SELECT borough, payment_type = 1 AS card, total_amount AS money, trip_distance AS way, pickup_location_id, dropoff_location_id, passenger_count, ratecode_id, payment_type,
         pickup_hour, weekday AS pickup_weekday, day_of_year AS pickup_day_of_year, month AS pickup_month, year AS pickup_year,
         CAST(duration_minutes AS INTEGER) AS duration,
         TRY_CAST(trunc(trip_distance) AS INTEGER) AS trip_distance,
         TRY_CAST(trunc(fare_amount) AS INTEGER) AS fare_amount,
         TRY_CAST(trunc(tolls_amount) AS INTEGER) AS tolls_amount,
         TRY_CAST(trunc(total_amount) AS INTEGER) AS total_amount,
         TRY_CAST(trunc(mta_tax) AS INTEGER) AS mta_tax,
         TRY_CAST(trunc(improvement_surcharge) AS INTEGER) AS improvement_surcharge,
         TRY_CAST(trunc(extra) AS INTEGER) AS extra,
         TRY_CAST(trunc(tip_amount) AS INTEGER) AS tip_amount
  FROM t JOIN (SELECT DISTINCT borough, location_id FROM borough_members) m ON m.location_id = t.pickup_location_id
)
SELECT borough, statistic, value, count(*) AS trips, sum(money) AS revenue, sum(way) AS miles
FROM v UNPIVOT (value FOR statistic IN (
  pickup_hour, pickup_weekday, pickup_day_of_year, pickup_month, pickup_year,
  pickup_location_id, dropoff_location_id, passenger_count, ratecode_id, payment_type, duration,
  trip_distance, fare_amount, tolls_amount, total_amount, mta_tax, improvement_surcharge, extra, tip_amount))
WHERE statistic <> 'tip_amount' OR card
GROUP BY 1, 2, 3
