-- Current readings plus resolved legacy rows.
WITH res AS (
    SELECT l.*, s.sensor_id
    FROM (SELECT *, upper(regexp_replace(sensor_code, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}\x{1680}\x{2028}\x{2029}\x{0085}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}\x{1680}\x{2028}\x{2029}\x{0085}]+$', '', 'g')) AS code FROM legacy_readings) l
    LEFT JOIN sensors s
      ON l.code = s.sensor_code AND l."timestamp" >= s.installed_at
     AND (s.retired_at IS NULL OR l."timestamp" < s.retired_at)
),
cur AS (
    SELECT reading_id, sensor_id, "timestamp", temperature_value, sound_value
    FROM (SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY received_at DESC) AS rn FROM readings)
    WHERE rn = 1
)
SELECT reading_id, sensor_id, "timestamp", temperature_value, sound_value, 'readings' AS source FROM cur
UNION ALL
SELECT CAST(NULL AS BIGINT), sensor_id, "timestamp", temperature, sound_volume, 'legacy' FROM res
