SELECT 'taxi_company_present' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(taxi_company IS NOT NULL, false)) AS BIGINT) AS rejected FROM common_trips
UNION ALL
SELECT 'pickup_datetime_present' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(pickup_datetime IS NOT NULL, false)) AS BIGINT) AS rejected FROM common_trips
UNION ALL
SELECT 'dropoff_datetime_present' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(dropoff_datetime IS NOT NULL, false)) AS BIGINT) AS rejected FROM common_trips
UNION ALL
SELECT 'pickup_location_id_present' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(pickup_location_id IS NOT NULL, false)) AS BIGINT) AS rejected FROM common_trips
UNION ALL
SELECT 'dropoff_location_id_present' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(dropoff_location_id IS NOT NULL, false)) AS BIGINT) AS rejected FROM common_trips
UNION ALL
SELECT 'passenger_count_present' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(passenger_count IS NOT NULL, false)) AS BIGINT) AS rejected FROM common_trips
UNION ALL
SELECT 'trip_distance_present' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(trip_distance IS NOT NULL AND NOT isnan(trip_distance), false)) AS BIGINT) AS rejected FROM common_trips
UNION ALL
SELECT 'ratecode_id_present' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(ratecode_id IS NOT NULL, false)) AS BIGINT) AS rejected FROM common_trips
UNION ALL
SELECT 'fare_amount_present' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(fare_amount IS NOT NULL AND NOT isnan(fare_amount), false)) AS BIGINT) AS rejected FROM common_trips
UNION ALL
SELECT 'tolls_amount_present' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(tolls_amount IS NOT NULL AND NOT isnan(tolls_amount), false)) AS BIGINT) AS rejected FROM common_trips
UNION ALL
SELECT 'total_amount_present' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(total_amount IS NOT NULL AND NOT isnan(total_amount), false)) AS BIGINT) AS rejected FROM common_trips
UNION ALL
SELECT 'mta_tax_present' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(mta_tax IS NOT NULL AND NOT isnan(mta_tax), false)) AS BIGINT) AS rejected FROM common_trips
UNION ALL
SELECT 'improvement_surcharge_present' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(improvement_surcharge IS NOT NULL AND NOT isnan(improvement_surcharge), false)) AS BIGINT) AS rejected FROM common_trips
UNION ALL
SELECT 'extra_present' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(extra IS NOT NULL AND NOT isnan(extra), false)) AS BIGINT) AS rejected FROM common_trips
UNION ALL
SELECT 'tip_amount_present' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(tip_amount IS NOT NULL AND NOT isnan(tip_amount), false)) AS BIGINT) AS rejected FROM common_trips
UNION ALL
SELECT 'payment_type_present' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(payment_type IS NOT NULL, false)) AS BIGINT) AS rejected FROM common_trips
UNION ALL
SELECT 'company_known' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(taxi_company IN ('yellow', 'green'), false)) AS BIGINT) AS rejected FROM common_trips
UNION ALL
SELECT 'pickup_zone_known' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(pickup_location_id BETWEEN 1 AND 265, false)) AS BIGINT) AS rejected FROM common_trips
UNION ALL
SELECT 'dropoff_zone_known' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(dropoff_location_id BETWEEN 1 AND 265, false)) AS BIGINT) AS rejected FROM common_trips
UNION ALL
SELECT 'ratecode_known' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(ratecode_id BETWEEN 1 AND 6, false)) AS BIGINT) AS rejected FROM common_trips
UNION ALL
SELECT 'payment_known' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(payment_type BETWEEN 1 AND 6, false)) AS BIGINT) AS rejected FROM common_trips
UNION ALL
SELECT 'pickup_in_period' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(year(pickup_datetime) BETWEEN 2010 AND 2018, false)) AS BIGINT) AS rejected FROM common_trips
UNION ALL
SELECT 'dropoff_in_period' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(year(dropoff_datetime) BETWEEN 2010 AND 2018, false)) AS BIGINT) AS rejected FROM common_trips
UNION ALL
SELECT 'duration_in_bounds' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(date_diff('minute', date_trunc('minute', pickup_datetime), date_trunc('minute', dropoff_datetime)) BETWEEN 0 AND 720, false)) AS BIGINT) AS rejected FROM common_trips
UNION ALL
SELECT 'passengers_in_bounds' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(passenger_count BETWEEN 1 AND 6, false)) AS BIGINT) AS rejected FROM common_trips
UNION ALL
SELECT 'trip_distance_in_bounds' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(trip_distance BETWEEN 0 AND 110, false)) AS BIGINT) AS rejected FROM common_trips
UNION ALL
SELECT 'fare_amount_in_bounds' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(fare_amount BETWEEN 0 AND 200, false)) AS BIGINT) AS rejected FROM common_trips
UNION ALL
SELECT 'tolls_amount_in_bounds' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(tolls_amount BETWEEN 0 AND 120, false)) AS BIGINT) AS rejected FROM common_trips
UNION ALL
SELECT 'total_amount_in_bounds' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(total_amount BETWEEN 0 AND 250, false)) AS BIGINT) AS rejected FROM common_trips
UNION ALL
SELECT 'mta_tax_in_bounds' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(mta_tax BETWEEN 0 AND 1, false)) AS BIGINT) AS rejected FROM common_trips
UNION ALL
SELECT 'improvement_surcharge_in_bounds' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(improvement_surcharge BETWEEN 0 AND 0.5, false)) AS BIGINT) AS rejected FROM common_trips
UNION ALL
SELECT 'extra_in_bounds' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(extra BETWEEN 0 AND 1, false)) AS BIGINT) AS rejected FROM common_trips
UNION ALL
SELECT 'tip_amount_in_bounds' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(tip_amount BETWEEN 0 AND 60, false)) AS BIGINT) AS rejected FROM common_trips
