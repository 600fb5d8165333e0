-- Pooled day-to-day best-bin transitions.
WITH r AS (
    SELECT *,
           CASE WHEN isnan(temperature_value) THEN NULL ELSE temperature_value END AS t,
           CASE WHEN isnan(sound_value) THEN NULL ELSE sound_value END AS s
    FROM readings
    WHERE "timestamp" IS NOT NULL
),
sc AS (
    SELECT CAST("timestamp" AS DATE) AS date, CAST((hour("timestamp") * 3600 + minute("timestamp") * 60 + second("timestamp")) // 900 AS INTEGER) AS bin, sum((t - s) * (t - s)) AS score
    FROM r WHERE t IS NOT NULL AND s IS NOT NULL GROUP BY ALL
),
daily AS (SELECT date, bin FROM (SELECT *, row_number() OVER (PARTITION BY date ORDER BY score DESC, bin) AS rn FROM sc) WHERE rn = 1),
tr AS (SELECT a.bin AS from_bin, b.bin AS to_bin FROM daily a JOIN daily b ON b.date = a.date + 1),
c AS (SELECT from_bin, to_bin, count(*) AS transitions FROM tr GROUP BY ALL)
SELECT from_bin, to_bin, transitions, transitions / sum(transitions) OVER (PARTITION BY from_bin) AS probability FROM c
