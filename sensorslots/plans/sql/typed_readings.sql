-- Legacy exports in the three-column reading schema.
SELECT "timestamp", temperature AS temperature_value, sound_volume AS sound_value FROM legacy_readings
