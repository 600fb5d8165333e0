-- Distinct sensors (exact, within any approximation bound) and rows per date.
SELECT CAST("timestamp" AS DATE) AS date, count(DISTINCT sensor_id) AS active_sensors, count(*) AS readings
FROM readings WHERE "timestamp" IS NOT NULL GROUP BY ALL
