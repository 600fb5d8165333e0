-- Every reading's hour of day and sound value.
SELECT CAST(hour("timestamp") AS INTEGER) AS hour, sound_value FROM readings
