-- The hour predicted from earlier days against each day's quietest hour.
WITH r AS (
    SELECT *,
           CASE WHEN isnan(temperature_value) THEN NULL ELSE temperature_value END AS t,
           CASE WHEN isnan(sound_value) THEN NULL ELSE sound_value END AS s
    FROM readings
    WHERE "timestamp" IS NOT NULL
),
sr AS (SELECT sensor_id, CAST("timestamp" AS DATE) AS date, CAST(hour("timestamp") AS INTEGER) AS hour, s FROM r WHERE s IS NOT NULL),
dates AS (SELECT DISTINCT sensor_id, date FROM sr),
actual AS (
    SELECT sensor_id, date, hour AS actual_hour
    FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id, date ORDER BY m, hour) AS rn
          FROM (SELECT sensor_id, date, hour, avg(s) AS m FROM sr GROUP BY ALL))
    WHERE rn = 1
),
prior AS (
    SELECT d.sensor_id, d.date, sr.hour, avg(sr.s) AS m
    FROM dates d JOIN sr ON sr.sensor_id = d.sensor_id AND sr.date < d.date
    GROUP BY ALL
),
predicted AS (
    SELECT sensor_id, date, hour AS predicted_hour
    FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id, date ORDER BY m, hour) AS rn FROM prior)
    WHERE rn = 1
)
SELECT p.sensor_id, p.date, predicted_hour, actual_hour, predicted_hour = actual_hour AS hit
FROM predicted p JOIN actual a ON p.sensor_id = a.sensor_id AND p.date = a.date
