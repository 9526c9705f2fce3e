WITH pairs AS (
  SELECT pickup_location_id, dropoff_location_id, count(*) AS trips
  FROM clean WHERE pickup_location_id <> dropoff_location_id GROUP BY 1, 2
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY pickup_location_id ORDER BY trips DESC) AS rank FROM pairs
),
n AS (SELECT pickup_location_id, count(*) AS pickups FROM clean GROUP BY 1),
span AS (SELECT min(pickups) AS lo, max(pickups) AS hi FROM n),
budget AS (
  SELECT pickup_location_id,
         CASE WHEN hi = lo THEN 2 ELSE greatest(2, CAST(round_even(10.0 * (pickups - lo) / (hi - lo), 0) AS INTEGER)) END AS b
  FROM n, span
)
SELECT r.pickup_location_id AS source, r.dropoff_location_id AS target, CAST(r.trips AS BIGINT) AS weight,
       CAST(r.rank AS INTEGER) AS rank
FROM ranked r JOIN budget USING (pickup_location_id)
WHERE r.rank <= budget.b
