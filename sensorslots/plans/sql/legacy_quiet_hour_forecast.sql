-- Quietest hour on each of the next span days after the last reading's date.
WITH r AS (
    SELECT "timestamp", temperature AS t, sound_volume AS s
    FROM legacy_readings
    WHERE "timestamp" IS NOT NULL
),
h AS (
    SELECT CAST(hour("timestamp") AS INTEGER) AS hour, avg(s) AS m,
           min("timestamp") AS f, max("timestamp") AS l
    FROM r GROUP BY ALL
),
best AS (
    SELECT hour AS best_hour
    FROM (SELECT *, row_number() OVER (ORDER BY m, hour) AS rn FROM h WHERE m IS NOT NULL)
    WHERE rn = 1
),
sp AS (
    SELECT CAST(max(l) AS DATE) AS last_date, CAST(date_diff('day', CAST(min(f) AS DATE), CAST(max(l) AS DATE)) AS INTEGER) AS span
    FROM h GROUP BY ALL
),
days AS (
    SELECT last_date, unnest(generate_series(1, span)) AS i FROM sp
)
SELECT CAST(last_date + CAST(i AS INTEGER) AS TIMESTAMP) + to_hours(best_hour) AS "timestamp"
FROM days CROSS JOIN best
