-- Each building's daily best 15-minute bin over its sensors pooled.
WITH r AS (
    SELECT x."timestamp", lower(trim(z.site)) AS site,
           CASE WHEN isnan(x.temperature_value) THEN NULL ELSE x.temperature_value END AS t,
           CASE WHEN isnan(x.sound_value) THEN NULL ELSE x.sound_value END AS s
    FROM readings x JOIN sensors z ON x.sensor_id = z.sensor_id
    WHERE x."timestamp" IS NOT NULL
),
sc AS (
    SELECT site, CAST("timestamp" AS DATE) AS date,
           CAST((hour("timestamp") * 3600 + minute("timestamp") * 60 + second("timestamp")) // 900 AS INTEGER) AS bin,
           sum((t - s) * (t - s)) AS score
    FROM r WHERE t IS NOT NULL AND s IS NOT NULL
    GROUP BY ALL
)
SELECT site, date, bin AS optimal_time_region_index
FROM (SELECT *, row_number() OVER (PARTITION BY site, date ORDER BY score DESC, bin) AS rn FROM sc)
WHERE rn = 1
