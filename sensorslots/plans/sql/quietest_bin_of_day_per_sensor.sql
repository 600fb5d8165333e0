-- Per sensor, the bin of the day with the lowest mean sound.
WITH r AS (
    SELECT *,
           CASE WHEN isnan(temperature_value) THEN NULL ELSE temperature_value END AS t,
           CASE WHEN isnan(sound_value) THEN NULL ELSE sound_value END AS s
    FROM readings
    WHERE "timestamp" IS NOT NULL
),
b AS (SELECT sensor_id, CAST((hour("timestamp") * 3600 + minute("timestamp") * 60 + second("timestamp")) // 900 AS INTEGER) AS bin, avg(s) AS m FROM r WHERE s IS NOT NULL GROUP BY ALL)
SELECT sensor_id, bin, m AS mean_noise
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY m, bin) AS rn FROM b) WHERE rn = 1
