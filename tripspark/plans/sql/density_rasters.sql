WITH trips AS (
  SELECT 'yellow' AS company, pickup_longitude AS plon, pickup_latitude AS plat, dropoff_longitude AS dlon, dropoff_latitude AS dlat FROM yellow_trips_v1
  UNION ALL SELECT 'yellow', pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude FROM yellow_trips_v2
  UNION ALL SELECT 'green', Pickup_longitude, Pickup_latitude, Dropoff_longitude, Dropoff_latitude FROM green_trips_v1
  UNION ALL SELECT 'green', Pickup_longitude, Pickup_latitude, Dropoff_longitude, Dropoff_latitude FROM green_trips_v2
),
clipped AS (
  SELECT * FROM trips
  WHERE plon > -74.354857 AND plon < -73.708329 AND dlon > -74.354857 AND dlon < -73.708329
    AND plat > 40.437467 AND plat < 41.083995 AND dlat > 40.437467 AND dlat < 41.083995
),
ends AS (
  SELECT 'pickup' AS trip_end, company, plon AS lon, plat AS lat FROM clipped
  UNION ALL SELECT 'dropoff', company, dlon, dlat FROM clipped
),
cells AS (
  SELECT trip_end, company,
         CAST(trunc((lat - 40.437467) / (0.646528 / 5000)) AS INTEGER) AS lat_index,
         CAST(trunc((lon + 74.354857) / (0.646528 / 5000)) AS INTEGER) AS lng_index
  FROM ends
),
counted AS (
  SELECT trip_end, company, lat_index, lng_index, count(*) AS trips FROM cells GROUP BY ALL
  UNION ALL
  SELECT trip_end, 'all', lat_index, lng_index, count(*) FROM cells GROUP BY trip_end, lat_index, lng_index
)
SELECT trip_end, company, lat_index, lng_index, CAST(trips AS BIGINT) AS trips, ln(trips + 1) AS intensity FROM counted
