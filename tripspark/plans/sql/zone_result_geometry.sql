WITH c AS (SELECT pickup_location_id AS location_id, count(*) AS trips FROM clean GROUP BY 1)
SELECT v.location_id, v.ring, v.seq, v.x, v.y, c.trips
FROM zone_vertices v JOIN c ON v.location_id = c.location_id
