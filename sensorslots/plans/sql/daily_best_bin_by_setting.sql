-- Daily best bin per valid markovian setting.
WITH v AS (
    SELECT st.*, lower(trim(predictor_type)) AS predictor,
           CASE WHEN lower(trim(predictor_type)) IS NULL OR lower(trim(predictor_type)) NOT IN ('mean', 'markovian') THEN 'unknown_predictor'
                WHEN lower(trim(predictor_type)) = 'markovian' AND (bin_seconds IS NULL OR bin_seconds <= 0) THEN 'bad_bin_seconds'
                WHEN st.sensor_id IS NOT NULL AND st.sensor_id NOT IN (SELECT sensor_id FROM sensors) THEN 'unknown_sensor'
           END AS problem
    FROM run_settings st
),
r AS (
    SELECT *,
           CASE WHEN isnan(temperature_value) THEN NULL ELSE temperature_value END AS t,
           CASE WHEN isnan(sound_value) THEN NULL ELSE sound_value END AS s
    FROM readings
    WHERE "timestamp" IS NOT NULL
),
runs AS (SELECT setting_id, bin_seconds, sensor_id FROM v WHERE problem IS NULL AND predictor = 'markovian'),
sc AS (
    SELECT runs.setting_id, CAST(r."timestamp" AS DATE) AS date,
           CAST((hour(r."timestamp") * 3600 + minute(r."timestamp") * 60 + second(r."timestamp")) // runs.bin_seconds AS INTEGER) AS bin,
           sum((r.t - r.s) * (r.t - r.s)) AS score
    FROM runs JOIN r ON runs.sensor_id IS NULL OR runs.sensor_id = r.sensor_id
    WHERE r.t IS NOT NULL AND r.s IS NOT NULL
    GROUP BY ALL
)
SELECT setting_id, date, bin AS optimal_time_region_index
FROM (SELECT *, row_number() OVER (PARTITION BY setting_id, date ORDER BY score DESC, bin) AS rn FROM sc) WHERE rn = 1
