-- Sensor and time pairs under two or more reading ids.
SELECT sensor_id, "timestamp", list(DISTINCT reading_id ORDER BY reading_id) AS reading_ids
FROM readings WHERE "timestamp" IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT reading_id) >= 2
