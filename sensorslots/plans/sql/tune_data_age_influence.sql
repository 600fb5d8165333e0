WITH scores AS (
    SELECT sensor_id, CAST(timestamp AS DATE) AS date,
           (hour(timestamp) * 3600 + minute(timestamp) * 60 + second(timestamp)) // 900 AS bin,
           sum((temperature_value - sound_value) ^ 2) AS score
    FROM readings
    WHERE timestamp IS NOT NULL AND temperature_value IS NOT NULL AND sound_value IS NOT NULL
      AND NOT isnan(temperature_value) AND NOT isnan(sound_value)
    GROUP BY ALL
),
best AS (
    SELECT sensor_id, date, bin FROM scores
    QUALIFY row_number() OVER (PARTITION BY sensor_id, date ORDER BY score DESC, bin) = 1
),
moves AS (
    SELECT a.sensor_id, b.date, a.bin AS f, b.bin AS t
    FROM best a JOIN best b ON a.sensor_id = b.sensor_id AND b.date = a.date + 1
),
k AS (SELECT DISTINCT data_age_influence AS k FROM run_settings WHERE data_age_influence > 0),
trials AS (SELECT * FROM moves CROSS JOIN k),
votes AS (
    SELECT x.sensor_id, x.date, x.k, e.t, count(*) AS n
    FROM trials x JOIN moves e ON e.sensor_id = x.sensor_id AND e.f = x.f AND e.date BETWEEN x.date - x.k AND x.date - 1
    GROUP BY x.sensor_id, x.date, x.k, e.t
    QUALIFY row_number() OVER (PARTITION BY x.sensor_id, x.date, x.k ORDER BY count(*) DESC, e.t) = 1
),
scored AS (
    SELECT x.sensor_id, x.k AS data_age_influence, count(*) AS trials,
           count(*) FILTER (coalesce(v.t, x.f) = x.t) AS hits
    FROM trials x LEFT JOIN votes v ON v.sensor_id = x.sensor_id AND v.date = x.date AND v.k = x.k
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY hits DESC, data_age_influence) = 1 AS chosen FROM scored
