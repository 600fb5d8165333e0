-- Legacy rows with the sensor id their code and time resolve to.
WITH res AS (
    SELECT l.*, s.sensor_id
    FROM (SELECT *, upper(regexp_replace(sensor_code, '^[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}\x{1680}\x{2028}\x{2029}\x{0085}]+|[\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}\x{1680}\x{2028}\x{2029}\x{0085}]+$', '', 'g')) AS code FROM legacy_readings) l
    LEFT JOIN sensors s
      ON l.code = s.sensor_code AND l."timestamp" >= s.installed_at
     AND (s.retired_at IS NULL OR l."timestamp" < s.retired_at)
)
SELECT "timestamp", temperature, sound_volume, sensor_code, sensor_id FROM res
