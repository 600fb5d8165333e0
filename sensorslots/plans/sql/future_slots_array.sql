-- The pooled forecast as one array.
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
    SELECT CAST(max("timestamp") AS DATE) AS last_date,
           CAST(date_diff('day', CAST(min("timestamp") AS DATE), CAST(max("timestamp") AS DATE)) AS INTEGER) AS span,
           count(*) AS n
    FROM r
)
SELECT CASE WHEN best_hour IS NULL OR span < 1 THEN CAST([] AS TIMESTAMP[])
            ELSE list_transform(generate_series(1, span), lambda i: CAST(last_date + CAST(i AS INTEGER) AS TIMESTAMP) + to_hours(best_hour))
       END AS slots
FROM sp CROSS JOIN best WHERE n > 0
