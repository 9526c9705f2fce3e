SELECT vendor_id, payment_type,
       CAST(CASE lower(vendor_id) WHEN 'cmt' THEN 1 WHEN 'vts' THEN 2 WHEN 'dds' THEN 3 END AS INTEGER) AS vendor_code,
       CAST(CASE lower(payment_type) WHEN 'crd' THEN 1 WHEN 'csh' THEN 2 WHEN 'noc' THEN 3 WHEN 'dis' THEN 4
            WHEN 'unk' THEN 5 END AS INTEGER) AS payment_code,
       count(*) AS trips
FROM yellow_trips_v1
GROUP BY ALL
