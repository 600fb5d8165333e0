-- Every reading with its time features and squared gap.
SELECT reading_id, sensor_id, "timestamp",
       CAST(hour("timestamp") AS INTEGER) AS hour,
       CAST("timestamp" AS DATE) AS date,
       CAST((hour("timestamp") * 3600 + minute("timestamp") * 60 + second("timestamp")) AS INTEGER) AS second_of_day,
       CAST((hour("timestamp") * 3600 + minute("timestamp") * 60 + second("timestamp")) // 900 AS INTEGER) AS bin,
       CAST(dayofyear("timestamp") AS INTEGER) AS day_of_year,
       (CASE WHEN isnan(temperature_value) THEN NULL ELSE temperature_value END
        - CASE WHEN isnan(sound_value) THEN NULL ELSE sound_value END)
     * (CASE WHEN isnan(temperature_value) THEN NULL ELSE temperature_value END
        - CASE WHEN isnan(sound_value) THEN NULL ELSE sound_value END) AS squared_gap
FROM readings
