-- Per sensor: quietest hour, first and last reading and the day span.
WITH r AS (
    SELECT *,
           CASE WHEN isnan(temperature_value) THEN NULL ELSE temperature_value END AS t,
           CASE WHEN isnan(sound_value) THEN NULL ELSE sound_value END AS s
    FROM readings
    WHERE "timestamp" IS NOT NULL
),
h AS (SELECT sensor_id, CAST(hour("timestamp") AS INTEGER) AS hour, avg(s) AS m FROM r GROUP BY ALL),
best AS (
    SELECT sensor_id, hour AS best_hour
    FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY m, hour) AS rn FROM h WHERE m IS NOT NULL)
    WHERE rn = 1
),
sp AS (
    SELECT sensor_id, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
           CAST(date_diff('day', CAST(min("timestamp") AS DATE), CAST(max("timestamp") AS DATE)) AS INTEGER) AS days_difference
    FROM r GROUP BY ALL
)
SELECT sensor_id, best_hour, first_timestamp, last_timestamp, days_difference
FROM sp LEFT JOIN best USING (sensor_id)
