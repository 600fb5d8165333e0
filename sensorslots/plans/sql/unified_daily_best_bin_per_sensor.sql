-- Each date's bin with the largest summed squared gap; ties to the lowest bin.
WITH res AS (
    SELECT l.*, s.sensor_id
    FROM (SELECT *, upper(regexp_replace(sensor_code, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}\x{1680}\x{2028}\x{2029}\x{0085}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}\x{1680}\x{2028}\x{2029}\x{0085}]+$', '', 'g')) AS code FROM legacy_readings) l
    LEFT JOIN sensors s
      ON l.code = s.sensor_code AND l."timestamp" >= s.installed_at
     AND (s.retired_at IS NULL OR l."timestamp" < s.retired_at)
),
cur AS (
    SELECT reading_id, sensor_id, "timestamp", temperature_value, sound_value
    FROM (SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY received_at DESC) AS rn FROM readings)
    WHERE rn = 1
),
r AS (
    SELECT sensor_id, "timestamp",
           CASE WHEN isnan(temperature_value) THEN NULL ELSE temperature_value END AS t,
           CASE WHEN isnan(sound_value) THEN NULL ELSE sound_value END AS s
    FROM (SELECT sensor_id, "timestamp", temperature_value, sound_value FROM cur
          UNION ALL
          SELECT sensor_id, "timestamp", temperature, sound_volume FROM res)
    WHERE "timestamp" IS NOT NULL AND sensor_id IS NOT NULL
),
sc AS (
    SELECT sensor_id, CAST("timestamp" AS DATE) AS date, CAST((hour("timestamp") * 3600 + minute("timestamp") * 60 + second("timestamp")) // 900 AS INTEGER) AS bin, sum((t - s) * (t - s)) AS score
    FROM r WHERE t IS NOT NULL AND s IS NOT NULL
    GROUP BY ALL
)
SELECT sensor_id, date, bin AS optimal_time_region_index
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id, date ORDER BY score DESC, bin) AS rn FROM sc)
WHERE rn = 1
