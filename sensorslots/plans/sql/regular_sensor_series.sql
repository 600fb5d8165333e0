WITH slots AS (
    SELECT r.sensor_id, time_bucket(INTERVAL 15 MINUTE, r.timestamp) AS slot_start, count(*) AS readings,
           avg(r.temperature_value) FILTER (NOT isnan(r.temperature_value)) AS t,
           avg(r.sound_value) FILTER (NOT isnan(r.sound_value)) AS s
    FROM readings r JOIN sensors USING (sensor_id)
    WHERE r.timestamp >= installed_at AND (retired_at IS NULL OR r.timestamp < retired_at)
    GROUP BY ALL
),
grid AS (
    SELECT sensor_id, unnest(generate_series(min(slot_start), max(slot_start), INTERVAL 15 MINUTE)) AS slot_start
    FROM slots GROUP BY sensor_id
),
known AS (
    SELECT g.sensor_id, g.slot_start, coalesce(readings, 0) AS readings, t, s,
           CASE WHEN t IS NOT NULL THEN g.slot_start END AS t_at, CASE WHEN s IS NOT NULL THEN g.slot_start END AS s_at
    FROM grid g LEFT JOIN slots USING (sensor_id, slot_start)
),
around AS (
    SELECT *,
           last_value(t IGNORE NULLS) OVER b AS t0, last_value(t_at IGNORE NULLS) OVER b AS t0_at,
           first_value(t IGNORE NULLS) OVER a AS t1, first_value(t_at IGNORE NULLS) OVER a AS t1_at,
           last_value(s IGNORE NULLS) OVER b AS s0, last_value(s_at IGNORE NULLS) OVER b AS s0_at,
           first_value(s IGNORE NULLS) OVER a AS s1, first_value(s_at IGNORE NULLS) OVER a AS s1_at
    FROM known
    WINDOW b AS (PARTITION BY sensor_id ORDER BY slot_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           a AS (PARTITION BY sensor_id ORDER BY slot_start ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT sensor_id, slot_start, readings,
       coalesce(t, t0 + (t1 - t0) * (epoch(slot_start) - epoch(t0_at)) / (epoch(t1_at) - epoch(t0_at))) AS temperature_value,
       coalesce(s, s0 + (s1 - s0) * (epoch(slot_start) - epoch(s0_at)) / (epoch(s1_at) - epoch(s0_at))) AS sound_value
FROM around
