WITH minutes AS (
  SELECT unnest([pickup_location_id, 0]) AS pickup_location_id,
         date_trunc('minute', pickup_datetime) AS first, date_trunc('minute', dropoff_datetime) AS last
  FROM clean
),
busy AS (
  SELECT pickup_location_id, minute, count(*) AS trips
  FROM (SELECT pickup_location_id, unnest(range(first, last, INTERVAL 1 MINUTE)) AS minute FROM minutes)
  GROUP BY 1, 2
),
stretch AS (
  SELECT *, minute - INTERVAL 1 MINUTE * row_number() OVER (PARTITION BY pickup_location_id, trips ORDER BY minute) AS nth FROM busy
)
SELECT pickup_location_id, min(minute)::TIMESTAMP AS from_minute, (max(minute) + INTERVAL 1 MINUTE)::TIMESTAMP AS to_minute, trips
FROM stretch GROUP BY pickup_location_id, trips, nth
