-- Legacy exports renamed to the reading schema.
SELECT "timestamp", temperature AS temperature_value, sound_volume AS sound_value, sensor_code FROM legacy_readings
