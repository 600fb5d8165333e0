-- Per sensor and reporting date, the quietest hour over the ten days ending that date.
WITH r AS (
    SELECT *,
           CASE WHEN isnan(temperature_value) THEN NULL ELSE temperature_value END AS t,
           CASE WHEN isnan(sound_value) THEN NULL ELSE sound_value END AS s
    FROM readings
    WHERE "timestamp" IS NOT NULL
),
dates AS (SELECT DISTINCT sensor_id, CAST("timestamp" AS DATE) AS date FROM r),
h AS (
    SELECT d.sensor_id, d.date, CAST(hour(r."timestamp") AS INTEGER) AS hour, avg(r.s) AS m
    FROM dates d JOIN r ON r.sensor_id = d.sensor_id
     AND CAST(r."timestamp" AS DATE) BETWEEN d.date - 9 AND d.date
    WHERE r.s IS NOT NULL
    GROUP BY ALL
)
SELECT sensor_id, date, hour AS best_hour, m AS mean_noise
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id, date ORDER BY m, hour) AS rn FROM h) WHERE rn = 1
