-- The hour with the lowest mean sound; ties to the lowest hour.
WITH r AS (
    SELECT *,
           CASE WHEN isnan(temperature_value) THEN NULL ELSE temperature_value END AS t,
           CASE WHEN isnan(sound_value) THEN NULL ELSE sound_value END AS s
    FROM readings
    WHERE "timestamp" IS NOT NULL
),
h AS (SELECT CAST(hour("timestamp") AS INTEGER) AS hour, avg(s) AS m FROM r WHERE s IS NOT NULL GROUP BY ALL)
SELECT hour AS best_hour, m AS mean_noise FROM h ORDER BY m, hour LIMIT 1
