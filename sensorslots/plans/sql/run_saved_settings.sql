WITH legacy AS (
    SELECT l.timestamp, l.temperature AS t, l.sound_volume AS s, s.sensor_id
    FROM legacy_readings l
    LEFT JOIN sensors s
      ON s.sensor_code = upper(regexp_replace(l.sensor_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
     AND l.timestamp >= s.installed_at AND (s.retired_at IS NULL OR l.timestamp < s.retired_at)
),
rows AS (
    SELECT 'readings' AS source, sensor_id, timestamp,
           CASE WHEN NOT isnan(temperature_value) THEN temperature_value END AS t,
           CASE WHEN NOT isnan(sound_value) THEN sound_value END AS s
    FROM readings WHERE timestamp IS NOT NULL
    UNION ALL SELECT 'legacy_readings', sensor_id, timestamp, t, s FROM legacy
),
checked AS (
    SELECT *, lower(trim(predictor_type)) AS p,
           coalesce(lower(trim(predictor_type)) IN ('mean', 'markovian'), false)
           AND coalesce(input_table IN ('readings', 'legacy_readings'), false)
           AND (sensor_id IS NULL OR sensor_id IN (SELECT sensor_id FROM sensors))
           AND (lower(trim(predictor_type)) <> 'markovian' OR coalesce(bin_seconds, 0) > 0) AS done
    FROM run_settings
),
read AS (
    SELECT c.setting_id, c.p, c.bin_seconds, r.timestamp, r.t, r.s
    FROM checked c JOIN rows r ON r.source = c.input_table AND (c.sensor_id IS NULL OR c.sensor_id = r.sensor_id)
    WHERE c.done
),
hours AS (SELECT setting_id, hour(timestamp) AS h, avg(s) AS noise FROM read WHERE p = 'mean' GROUP BY ALL),
quiet AS (SELECT setting_id, h FROM hours WHERE noise IS NOT NULL QUALIFY row_number() OVER (PARTITION BY setting_id ORDER BY noise, h) = 1),
spans AS (
    SELECT setting_id, max(timestamp)::DATE AS last, max(timestamp)::DATE - min(timestamp)::DATE AS n
    FROM read WHERE p = 'mean' GROUP BY setting_id
),
bins AS (
    SELECT setting_id, timestamp::DATE AS date, bin_seconds,
           (hour(timestamp) * 3600 + minute(timestamp) * 60 + second(timestamp)) // bin_seconds AS bin, sum((t - s) ^ 2) AS score
    FROM read WHERE p = 'markovian' AND t IS NOT NULL AND s IS NOT NULL GROUP BY ALL
),
best AS (SELECT * FROM bins QUALIFY row_number() OVER (PARTITION BY setting_id, date ORDER BY score DESC, bin) = 1),
slots AS (
    SELECT setting_id, n AS slots, CASE WHEN n > 0 THEN (last + n::INT)::TIMESTAMP + to_hours(h) END AS last_slot FROM quiet JOIN spans USING (setting_id)
    UNION ALL
    SELECT setting_id, count(*), max(date::TIMESTAMP + to_seconds(bin * bin_seconds)) FROM best GROUP BY setting_id
)
SELECT setting_id, done, CASE WHEN done THEN coalesce(slots, 0) END AS slots, last_slot
FROM checked LEFT JOIN slots USING (setting_id)
