-- Each date's readings as one sorted list.
WITH r AS (
    SELECT *,
           CASE WHEN isnan(temperature_value) THEN NULL ELSE temperature_value END AS t,
           CASE WHEN isnan(sound_value) THEN NULL ELSE sound_value END AS s
    FROM readings
    WHERE "timestamp" IS NOT NULL
)
SELECT CAST("timestamp" AS DATE) AS date,
       list({'second_of_day': CAST((hour("timestamp") * 3600 + minute("timestamp") * 60 + second("timestamp")) AS INTEGER), 'temperature_value': t, 'sound_value': s}
            ORDER BY CAST((hour("timestamp") * 3600 + minute("timestamp") * 60 + second("timestamp")) AS INTEGER) ASC NULLS FIRST, t ASC NULLS FIRST, s ASC NULLS FIRST) AS readings
FROM r GROUP BY ALL
