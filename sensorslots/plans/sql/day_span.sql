-- First and last reading time and the spans between them.
SELECT min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       CAST(date_diff('day', CAST(min("timestamp") AS DATE), CAST(max("timestamp") AS DATE)) AS INTEGER) AS day_span,
       CAST(dayofyear(max("timestamp")) - dayofyear(min("timestamp")) AS INTEGER) AS day_of_year_span
FROM readings
WHERE "timestamp" IS NOT NULL
HAVING count(*) > 0
