WITH ext AS (SELECT min(x) AS ext_min_x, max(x) AS ext_max_x, min(y) AS ext_min_y, max(y) AS ext_max_y FROM zone_vertices)
SELECT CAST(location_id AS INTEGER) AS location_id, CAST(count(DISTINCT ring) AS BIGINT) AS rings,
       CAST(count(*) AS BIGINT) AS vertices, min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y,
       any_value(ext_min_x) AS ext_min_x, any_value(ext_max_x) AS ext_max_x,
       any_value(ext_min_y) AS ext_min_y, any_value(ext_max_y) AS ext_max_y
FROM zone_vertices, ext
GROUP BY location_id
