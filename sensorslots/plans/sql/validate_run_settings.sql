-- Which saved settings can run and why the others cannot.
WITH v AS (
    SELECT st.*, lower(trim(predictor_type)) AS predictor,
           CASE WHEN lower(trim(predictor_type)) IS NULL OR lower(trim(predictor_type)) NOT IN ('mean', 'markovian') THEN 'unknown_predictor'
                WHEN lower(trim(predictor_type)) = 'markovian' AND (bin_seconds IS NULL OR bin_seconds <= 0) THEN 'bad_bin_seconds'
                WHEN st.sensor_id IS NOT NULL AND st.sensor_id NOT IN (SELECT sensor_id FROM sensors) THEN 'unknown_sensor'
           END AS problem
    FROM run_settings st
)
SELECT setting_id, predictor, problem IS NULL AS valid, problem FROM v
