WITH old AS (
    SELECT s.sensor_id, l.timestamp, l.temperature, l.sound_volume
    FROM legacy_readings l
    JOIN sensors s
      ON s.sensor_code = upper(regexp_replace(l.sensor_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
     AND l.timestamp >= s.installed_at AND (s.retired_at IS NULL OR l.timestamp < s.retired_at)
),
old_slots AS (
    SELECT sensor_id, time_bucket(INTERVAL 15 MINUTE, timestamp) AS slot,
           avg(temperature) FILTER (NOT isnan(temperature)) AS t, avg(sound_volume) FILTER (NOT isnan(sound_volume)) AS s
    FROM old GROUP BY ALL
),
new_slots AS (
    SELECT sensor_id, time_bucket(INTERVAL 15 MINUTE, timestamp) AS slot,
           avg(temperature_value) FILTER (NOT isnan(temperature_value)) AS t,
           avg(sound_value) FILTER (NOT isnan(sound_value)) AS s
    FROM readings WHERE timestamp IS NOT NULL GROUP BY ALL
)
SELECT o.sensor_id, count(o.t - n.t) AS temperature_slots, avg(o.t - n.t) AS temperature_offset,
       count(o.s - n.s) AS sound_slots, avg(o.s - n.s) AS sound_offset
FROM old_slots o JOIN new_slots n USING (sensor_id, slot)
GROUP BY o.sensor_id
HAVING count(o.t - n.t) + count(o.s - n.s) > 0
