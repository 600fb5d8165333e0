-- Mean sound per hour of day, all readings pooled.
WITH r AS (
    SELECT *,
           CASE WHEN isnan(temperature_value) THEN NULL ELSE temperature_value END AS t,
           CASE WHEN isnan(sound_value) THEN NULL ELSE sound_value END AS s
    FROM readings
    WHERE "timestamp" IS NOT NULL
)
SELECT CAST(hour("timestamp") AS INTEGER) AS hour, avg(s) AS mean_noise
FROM r WHERE s IS NOT NULL GROUP BY ALL
