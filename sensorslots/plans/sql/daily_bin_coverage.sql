-- Observed and missing 15-minute bins per sensor and date.
SELECT sensor_id, CAST("timestamp" AS DATE) AS date,
       CAST(count(DISTINCT CAST((hour("timestamp") * 3600 + minute("timestamp") * 60 + second("timestamp")) // 900 AS INTEGER)) AS INTEGER) AS observed_bins,
       CAST(96 - count(DISTINCT CAST((hour("timestamp") * 3600 + minute("timestamp") * 60 + second("timestamp")) // 900 AS INTEGER)) AS INTEGER) AS missing_bins
FROM readings WHERE "timestamp" IS NOT NULL GROUP BY ALL
