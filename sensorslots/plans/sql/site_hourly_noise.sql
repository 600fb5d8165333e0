-- Mean sound per building and hour.
WITH r AS (
    SELECT *,
           CASE WHEN isnan(temperature_value) THEN NULL ELSE temperature_value END AS t,
           CASE WHEN isnan(sound_value) THEN NULL ELSE sound_value END AS s
    FROM readings
    WHERE "timestamp" IS NOT NULL
),
sh AS (
    SELECT lower(trim(s.site)) AS site, CAST(hour(r."timestamp") AS INTEGER) AS hour, avg(r.s) AS mean_noise, count(r.s) AS readings
    FROM r JOIN sensors s ON r.sensor_id = s.sensor_id
    WHERE r.s IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM sh
