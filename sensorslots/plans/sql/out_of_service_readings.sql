-- Readings outside the service interval or from unknown sensors.
WITH j AS (
    SELECT r.reading_id, r.sensor_id, r."timestamp", r.batch_id,
           CASE WHEN s.sensor_id IS NULL THEN 'unknown_sensor'
                WHEN r."timestamp" < s.installed_at THEN 'before_install'
                WHEN s.retired_at IS NOT NULL AND r."timestamp" >= s.retired_at THEN 'after_retire'
           END AS reason
    FROM readings r LEFT JOIN sensors s ON r.sensor_id = s.sensor_id
    WHERE r."timestamp" IS NOT NULL
)
SELECT * FROM j WHERE reason IS NOT NULL
