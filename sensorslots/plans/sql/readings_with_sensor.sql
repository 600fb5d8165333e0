-- Every reading with its building, room and floor.
SELECT r.reading_id, r.sensor_id, r."timestamp", r.temperature_value, r.sound_value, s.site, s.room, s.floor
FROM readings r LEFT JOIN sensors s ON r.sensor_id = s.sensor_id
