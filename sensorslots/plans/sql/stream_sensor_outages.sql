WITH arrivals AS (SELECT DISTINCT sensor_id, received_at FROM readings),
spans AS (
    SELECT sensor_id,
           received_at AS silent_from,
           lead(received_at) OVER (PARTITION BY sensor_id ORDER BY received_at) AS silent_until
    FROM arrivals
)
SELECT sensor_id, silent_from, silent_until
FROM spans
WHERE epoch_us(coalesce(silent_until, (SELECT max(received_at) FROM readings))) - epoch_us(silent_from) > 86400000000
