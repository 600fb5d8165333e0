-- Quietest hour, calendar day span and last reading time.
WITH r AS (
    SELECT *,
           CASE WHEN isnan(temperature_value) THEN NULL ELSE temperature_value END AS t,
           CASE WHEN isnan(sound_value) THEN NULL ELSE sound_value END AS s
    FROM readings
    WHERE "timestamp" IS NOT NULL
),
h AS (SELECT CAST(hour("timestamp") AS INTEGER) AS hour, avg(s) AS m FROM r GROUP BY ALL),
best AS (SELECT min(hour) FILTER (WHERE m = (SELECT min(m) FROM h)) AS best_hour FROM h),
sp AS (
    SELECT CAST(date_diff('day', CAST(min("timestamp") AS DATE), CAST(max("timestamp") AS DATE)) AS INTEGER) AS days_difference,
           max("timestamp") AS last_timestamp, count(*) AS n
    FROM r
)
SELECT best_hour, days_difference, last_timestamp FROM best CROSS JOIN sp WHERE n > 0
