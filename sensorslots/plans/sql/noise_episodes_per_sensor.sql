WITH sound AS (
    SELECT sensor_id, timestamp, sound_value, avg(sound_value) OVER (PARTITION BY sensor_id, hour(timestamp)) AS usual
    FROM readings WHERE timestamp IS NOT NULL AND sound_value IS NOT NULL AND NOT isnan(sound_value)
),
loud AS (
    SELECT sensor_id, timestamp, count(*) AS n, max(sound_value) AS peak,
           timestamp - lag(timestamp) OVER (PARTITION BY sensor_id ORDER BY timestamp) <= INTERVAL 3600 SECOND AS follows
    FROM sound WHERE sound_value > usual + 10 GROUP BY sensor_id, timestamp
),
numbered AS (
    SELECT *, count(*) FILTER (follows IS NOT TRUE) OVER (PARTITION BY sensor_id ORDER BY timestamp) AS episode
    FROM loud
)
SELECT sensor_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, sum(n) AS loud_readings, max(peak) AS peak_sound
FROM numbered GROUP BY sensor_id, episode
