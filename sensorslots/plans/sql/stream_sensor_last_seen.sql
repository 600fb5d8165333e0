-- Per sensor: latest reading time, latest arrival and every row counted.
SELECT sensor_id, max("timestamp") AS last_timestamp, max(received_at) AS last_received_at, count(*) AS rows
FROM readings
GROUP BY ALL
