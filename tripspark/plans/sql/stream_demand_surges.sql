WITH hourly AS (
  SELECT pickup_location_id, date_trunc('hour', pickup_datetime)::TIMESTAMP AS hour_start, count(*) AS trips FROM clean GROUP BY 1, 2
),
judged AS (
  SELECT h.pickup_location_id, h.hour_start, h.trips, coalesce(sum(b.trips), 0) / 28.0 AS usual
  FROM hourly h LEFT JOIN hourly b
    ON b.pickup_location_id = h.pickup_location_id AND hour(b.hour_start) = hour(h.hour_start)
    AND b.hour_start BETWEEN h.hour_start - INTERVAL 28 DAY AND h.hour_start - INTERVAL 1 DAY
  GROUP BY ALL
)
SELECT pickup_location_id, hour_start, trips, CAST(usual AS DOUBLE) AS usual FROM judged WHERE trips >= 2 AND trips > 3 * usual
