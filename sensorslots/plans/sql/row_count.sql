-- Rows in the readings table.
SELECT count(*) AS row_count FROM readings
