-- Each date's bin with the largest summed squared gap; ties to the lowest bin.
WITH r AS (
    SELECT "timestamp", temperature AS t, sound_volume AS s
    FROM legacy_readings
    WHERE "timestamp" IS NOT NULL
),
sc AS (
    SELECT CAST("timestamp" AS DATE) AS date, CAST((hour("timestamp") * 3600 + minute("timestamp") * 60 + second("timestamp")) // 900 AS INTEGER) AS bin, sum((t - s) * (t - s)) AS score
    FROM r WHERE t IS NOT NULL AND s IS NOT NULL
    GROUP BY ALL
)
SELECT date, bin AS optimal_time_region_index
FROM (SELECT *, row_number() OVER (PARTITION BY date ORDER BY score DESC, bin) AS rn FROM sc)
WHERE rn = 1
