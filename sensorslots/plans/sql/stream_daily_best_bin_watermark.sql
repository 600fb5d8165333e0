-- Per-sensor daily best bins over rows not behind their load batch's watermark
-- (largest timestamp of all earlier batches minus 48 hours).
WITH b AS (
    SELECT batch_id, max("timestamp") AS m FROM readings WHERE "timestamp" IS NOT NULL GROUP BY ALL
),
w AS (
    SELECT batch_id,
           max(m) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 48 HOUR AS wm
    FROM b
),
r AS (
    SELECT x.*,
           CASE WHEN isnan(temperature_value) THEN NULL ELSE temperature_value END AS t,
           CASE WHEN isnan(sound_value) THEN NULL ELSE sound_value END AS s
    FROM readings x JOIN w USING (batch_id)
    WHERE x."timestamp" IS NOT NULL AND (w.wm IS NULL OR x."timestamp" >= w.wm)
),
sc AS (
    SELECT sensor_id, CAST("timestamp" AS DATE) AS date,
           CAST((hour("timestamp") * 3600 + minute("timestamp") * 60 + second("timestamp")) // 900 AS INTEGER) AS bin,
           sum((t - s) * (t - s)) AS score
    FROM r WHERE t IS NOT NULL AND s IS NOT NULL
    GROUP BY ALL
)
SELECT sensor_id, date, bin AS optimal_time_region_index
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id, date ORDER BY score DESC, bin) AS rn FROM sc)
WHERE rn = 1
