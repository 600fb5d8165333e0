-- Every reading with its wall-clock date.
SELECT *, CAST("timestamp" AS DATE) AS date FROM readings
