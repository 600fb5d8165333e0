-- Dates inside each sensor's range without a reading.
WITH p AS (SELECT DISTINCT sensor_id, CAST("timestamp" AS DATE) AS date FROM readings WHERE "timestamp" IS NOT NULL),
rng AS (SELECT sensor_id, min(date) AS f, max(date) AS l FROM p GROUP BY ALL),
cal AS (SELECT sensor_id, CAST(unnest(generate_series(CAST(f AS TIMESTAMP), CAST(l AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date FROM rng)
SELECT sensor_id, date FROM cal
EXCEPT
SELECT sensor_id, date FROM p
