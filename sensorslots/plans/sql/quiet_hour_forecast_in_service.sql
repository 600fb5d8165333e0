-- Per-sensor quiet-hour forecast over readings inside the sensor's service interval.
WITH r AS (
    SELECT x.*,
           CASE WHEN isnan(x.sound_value) THEN NULL ELSE x.sound_value END AS s
    FROM readings x JOIN sensors z ON x.sensor_id = z.sensor_id
    WHERE x."timestamp" IS NOT NULL AND x."timestamp" >= z.installed_at
      AND (z.retired_at IS NULL OR x."timestamp" < z.retired_at)
),
h AS (
    SELECT sensor_id, CAST(hour("timestamp") AS INTEGER) AS hour, avg(s) AS m,
           min("timestamp") AS f, max("timestamp") AS l
    FROM r GROUP BY ALL
),
best AS (
    SELECT sensor_id, hour AS best_hour
    FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY m, hour) AS rn FROM h WHERE m IS NOT NULL)
    WHERE rn = 1
),
sp AS (
    SELECT sensor_id, CAST(max(l) AS DATE) AS last_date,
           CAST(date_diff('day', CAST(min(f) AS DATE), CAST(max(l) AS DATE)) AS INTEGER) AS span
    FROM h GROUP BY ALL
),
days AS (SELECT sensor_id, last_date, unnest(generate_series(1, span)) AS i FROM sp)
SELECT sensor_id, CAST(last_date + CAST(i AS INTEGER) AS TIMESTAMP) + to_hours(best_hour) AS "timestamp"
FROM days JOIN best USING (sensor_id)
