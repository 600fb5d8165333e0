-- Per sensor: rows, missing values, exact repeats, corrected ids.
WITH d AS (
    SELECT reading_id, sensor_id, "timestamp", temperature_value, sound_value, batch_id, received_at, count(*) AS copies
    FROM readings GROUP BY ALL
),
c AS (
    SELECT sensor_id, count(*) FILTER (WHERE v > 1) AS corrected_ids
    FROM (SELECT sensor_id, reading_id, count(*) AS v FROM d GROUP BY ALL) GROUP BY ALL
)
SELECT d.sensor_id,
       CAST(sum(copies) AS BIGINT) AS rows,
       CAST(coalesce(sum(copies) FILTER (WHERE "timestamp" IS NULL), 0) AS BIGINT) AS null_timestamp,
       CAST(coalesce(sum(copies) FILTER (WHERE temperature_value IS NULL OR isnan(temperature_value)), 0) AS BIGINT) AS null_temperature,
       CAST(coalesce(sum(copies) FILTER (WHERE sound_value IS NULL OR isnan(sound_value)), 0) AS BIGINT) AS null_sound,
       CAST(sum(copies) - count(*) AS BIGINT) AS exact_repeats,
       CAST(any_value(c.corrected_ids) AS BIGINT) AS corrected_ids
FROM d JOIN c ON d.sensor_id = c.sensor_id
GROUP BY d.sensor_id
