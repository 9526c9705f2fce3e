SELECT * FROM clean
WHERE pickup_location_id IN (132, 138) OR dropoff_location_id IN (132, 138) OR ratecode_id = 3
