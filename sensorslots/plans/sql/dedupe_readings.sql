-- The latest arrival of each reading id.
SELECT reading_id, sensor_id, "timestamp", temperature_value, sound_value, batch_id, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY received_at DESC) AS rn FROM readings)
WHERE rn = 1
