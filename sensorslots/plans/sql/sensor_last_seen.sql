-- Every registered sensor with its latest reading and row count.
SELECT s.sensor_id, s.sensor_code, max(r."timestamp") AS last_timestamp, count(r.sensor_id) AS readings
FROM sensors s LEFT JOIN readings r ON r.sensor_id = s.sensor_id
GROUP BY s.sensor_id, s.sensor_code
