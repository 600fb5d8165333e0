-- How often each bin was a sensor's best bin.
WITH r AS (
    SELECT *,
           CASE WHEN isnan(temperature_value) THEN NULL ELSE temperature_value END AS t,
           CASE WHEN isnan(sound_value) THEN NULL ELSE sound_value END AS s
    FROM readings
    WHERE "timestamp" IS NOT NULL
),
daily AS (
    SELECT sensor_id, date, bin
    FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id, date ORDER BY score DESC, bin) AS rn
          FROM (SELECT sensor_id, CAST("timestamp" AS DATE) AS date, CAST((hour("timestamp") * 3600 + minute("timestamp") * 60 + second("timestamp")) // 900 AS INTEGER) AS bin,
                       sum((t - s) * (t - s)) AS score
                FROM r WHERE t IS NOT NULL AND s IS NOT NULL GROUP BY ALL))
    WHERE rn = 1
),
c AS (SELECT sensor_id, bin, count(*) AS days FROM daily GROUP BY ALL)
SELECT sensor_id, bin, days, days / sum(days) OVER (PARTITION BY sensor_id) AS share FROM c
