-- The latest reading time.
SELECT max("timestamp") AS last_timestamp FROM readings
