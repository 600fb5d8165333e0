-- Per sensor and date: counts, temperature and sound statistics, best bin.
WITH r AS (
    SELECT *,
           CASE WHEN isnan(temperature_value) THEN NULL ELSE temperature_value END AS t,
           CASE WHEN isnan(sound_value) THEN NULL ELSE sound_value END AS s
    FROM readings
    WHERE "timestamp" IS NOT NULL
),
d AS (
    SELECT sensor_id, CAST("timestamp" AS DATE) AS date, count(*) AS readings,
           min(t) AS min_temperature, max(t) AS max_temperature, avg(t) AS mean_temperature, avg(s) AS mean_sound
    FROM r GROUP BY ALL
),
daily AS (
    SELECT sensor_id, date, bin
    FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id, date ORDER BY score DESC, bin) AS rn
          FROM (SELECT sensor_id, CAST("timestamp" AS DATE) AS date, CAST((hour("timestamp") * 3600 + minute("timestamp") * 60 + second("timestamp")) // 900 AS INTEGER) AS bin,
                       sum((t - s) * (t - s)) AS score
                FROM r WHERE t IS NOT NULL AND s IS NOT NULL GROUP BY ALL))
    WHERE rn = 1
)
SELECT d.sensor_id, d.date, readings, min_temperature, max_temperature, mean_temperature, mean_sound, bin AS best_bin
FROM d LEFT JOIN daily ON d.sensor_id = daily.sensor_id AND d.date = daily.date
