WITH sound AS (
    SELECT r.sensor_id, CAST(r.timestamp AS DATE) AS date, r.sound_value AS x
    FROM readings r JOIN sensors USING (sensor_id)
    WHERE r.timestamp >= installed_at AND (retired_at IS NULL OR r.timestamp < retired_at)
      AND r.sound_value IS NOT NULL AND NOT isnan(r.sound_value)
),
days AS (SELECT DISTINCT sensor_id, date FROM sound),
splits AS (
    SELECT d.sensor_id, d.date AS shifted_on,
           avg(x) FILTER (s.date < d.date) AS noise_before, avg(x) FILTER (s.date >= d.date) AS noise_after,
           coalesce(var_pop(x) FILTER (s.date < d.date), 0) * count(*) FILTER (s.date < d.date)
               + var_pop(x) FILTER (s.date >= d.date) * count(*) FILTER (s.date >= d.date) AS remainder,
           var_pop(x) * count(*) AS total
    FROM days d JOIN sound s USING (sensor_id)
    GROUP BY d.sensor_id, d.date
    HAVING count(*) FILTER (s.date < d.date) > 0 AND min(x) < max(x)
)
SELECT sensor_id, shifted_on, noise_before, noise_after, 1 - remainder / total AS explained
FROM splits
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY round(remainder, 6), shifted_on) = 1
