-- Per valid markovian setting with a positive data_age_influence: next day's best bin
-- from the transitions arriving in its last data_age_influence days.
WITH v AS (
    SELECT st.*, lower(trim(predictor_type)) AS predictor,
           CASE WHEN lower(trim(predictor_type)) IS NULL OR lower(trim(predictor_type)) NOT IN ('mean', 'markovian') THEN 'unknown_predictor'
                WHEN lower(trim(predictor_type)) = 'markovian' AND (bin_seconds IS NULL OR bin_seconds <= 0) THEN 'bad_bin_seconds'
                WHEN st.sensor_id IS NOT NULL AND st.sensor_id NOT IN (SELECT sensor_id FROM sensors) THEN 'unknown_sensor'
           END AS problem
    FROM run_settings st
),
runs AS (
    SELECT setting_id, bin_seconds, sensor_id, data_age_influence AS k
    FROM v WHERE problem IS NULL AND predictor = 'markovian' AND data_age_influence >= 1
),
r AS (
    SELECT *,
           CASE WHEN isnan(temperature_value) THEN NULL ELSE temperature_value END AS t,
           CASE WHEN isnan(sound_value) THEN NULL ELSE sound_value END AS s
    FROM readings WHERE "timestamp" IS NOT NULL
),
sc AS (
    SELECT runs.setting_id, CAST(r."timestamp" AS DATE) AS date,
           CAST((hour(r."timestamp") * 3600 + minute(r."timestamp") * 60 + second(r."timestamp")) // runs.bin_seconds AS INTEGER) AS bin,
           sum((r.t - r.s) * (r.t - r.s)) AS score
    FROM runs JOIN r ON runs.sensor_id IS NULL OR runs.sensor_id = r.sensor_id
    WHERE r.t IS NOT NULL AND r.s IS NOT NULL
    GROUP BY ALL
),
daily AS (
    SELECT setting_id, date, bin
    FROM (SELECT *, row_number() OVER (PARTITION BY setting_id, date ORDER BY score DESC, bin) AS rn FROM sc)
    WHERE rn = 1
),
tr AS (
    SELECT a.setting_id, b.date AS to_date, a.bin AS from_bin, b.bin AS to_bin
    FROM daily a JOIN daily b ON a.setting_id = b.setting_id AND b.date = a.date + 1
),
last AS (SELECT setting_id, max(date) AS l, arg_max(bin, date) AS last_bin FROM daily GROUP BY ALL),
w AS (
    SELECT tr.setting_id, to_bin, count(*) AS n
    FROM tr JOIN last ON tr.setting_id = last.setting_id JOIN runs ON runs.setting_id = tr.setting_id
    WHERE from_bin = last_bin AND to_date BETWEEN l - (runs.k - 1) AND l
    GROUP BY ALL
),
pick AS (SELECT setting_id, to_bin, n FROM (SELECT *, row_number() OVER (PARTITION BY setting_id ORDER BY n DESC, to_bin) AS rn FROM w) WHERE rn = 1)
SELECT last.setting_id, l + 1 AS next_date, last_bin, coalesce(pick.to_bin, last_bin) AS predicted_bin,
       coalesce(pick.n, 0) AS support
FROM last JOIN runs ON runs.setting_id = last.setting_id LEFT JOIN pick ON last.setting_id = pick.setting_id
