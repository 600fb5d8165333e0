-- Quiet-hour forecast per valid mean setting.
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
runs AS (SELECT setting_id, sensor_id FROM v WHERE problem IS NULL AND predictor = 'mean'),
h AS (
    SELECT runs.setting_id, CAST(hour(r."timestamp") AS INTEGER) AS hour, avg(r.s) AS m,
           min(r."timestamp") AS f, max(r."timestamp") AS l
    FROM runs JOIN r ON runs.sensor_id IS NULL OR runs.sensor_id = r.sensor_id
    GROUP BY ALL
),
best AS (
    SELECT setting_id, hour AS best_hour
    FROM (SELECT *, row_number() OVER (PARTITION BY setting_id ORDER BY m, hour) AS rn FROM h WHERE m IS NOT NULL)
    WHERE rn = 1
),
sp AS (
    SELECT setting_id, CAST(max(l) AS DATE) AS last_date,
           CAST(date_diff('day', CAST(min(f) AS DATE), CAST(max(l) AS DATE)) AS INTEGER) AS span
    FROM h GROUP BY ALL
),
days AS (SELECT setting_id, last_date, unnest(generate_series(1, span)) AS i FROM sp)
SELECT setting_id, CAST(last_date + CAST(i AS INTEGER) AS TIMESTAMP) + to_hours(best_hour) AS "timestamp"
FROM days JOIN best USING (setting_id)
