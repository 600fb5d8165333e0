-- Largest non-null temperature, NaN counting as null.
SELECT max(CASE WHEN isnan(temperature_value) THEN NULL ELSE temperature_value END) AS max_temperature
FROM readings
