WITH place AS (SELECT sensor_id, lower(trim(site)) AS site, floor FROM sensors WHERE floor IS NOT NULL),
own AS (SELECT row_number() OVER () AS row, r.*, p.site, p.floor FROM readings r LEFT JOIN place p USING (sensor_id)),
moments AS (
    SELECT p.site, p.floor, p.sensor_id, r.timestamp,
           max({'a': r.received_at, 'i': r.reading_id, 't': r.temperature_value, 's': r.sound_value}) AS latest
    FROM readings r JOIN place p USING (sensor_id) WHERE r.timestamp IS NOT NULL GROUP BY ALL
),
others AS (SELECT DISTINCT a.sensor_id, b.sensor_id AS other FROM place a JOIN place b ON a.site = b.site AND a.floor = b.floor AND a.sensor_id <> b.sensor_id),
found AS (
    SELECT o.row, m.sensor_id, m.timestamp, m.latest
    FROM (SELECT own.*, others.other FROM own JOIN others USING (sensor_id)) o
    ASOF JOIN moments m ON m.sensor_id = o.other AND o.timestamp > m.timestamp
    QUALIFY row_number() OVER (PARTITION BY o.row ORDER BY m.timestamp DESC, m.latest.a DESC, m.latest.i DESC) = 1
)
SELECT own.reading_id, own.sensor_id, own.timestamp, own.temperature_value, own.sound_value,
       found.latest.i AS neighbour_reading_id, found.sensor_id AS neighbour_sensor_id, found.timestamp AS neighbour_timestamp,
       found.latest.t AS neighbour_temperature_value, found.latest.s AS neighbour_sound_value
FROM own LEFT JOIN found USING (row)
