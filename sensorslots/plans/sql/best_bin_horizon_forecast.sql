-- Roll the likeliest next best bin forward seven days.
WITH RECURSIVE r AS (
    SELECT *,
           CASE WHEN isnan(temperature_value) THEN NULL ELSE temperature_value END AS t,
           CASE WHEN isnan(sound_value) THEN NULL ELSE sound_value END AS s
    FROM readings
    WHERE "timestamp" IS NOT NULL
),
daily AS (
    SELECT sensor_id, date, bin
    FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id, date ORDER BY score DESC, bin) AS rn
          FROM (SELECT sensor_id, CAST("timestamp" AS DATE) AS date, CAST((hour("timestamp") * 3600 + minute("timestamp") * 60 + second("timestamp")) // 900 AS INTEGER) AS bin,
                       sum((t - s) * (t - s)) AS score
                FROM r WHERE t IS NOT NULL AND s IS NOT NULL GROUP BY ALL))
    WHERE rn = 1
),
tr AS (
    SELECT a.sensor_id, a.date AS from_date, b.date AS to_date, a.bin AS from_bin, b.bin AS to_bin
    FROM daily a JOIN daily b ON a.sensor_id = b.sensor_id AND b.date = a.date + 1
),
c AS (SELECT sensor_id, from_bin, to_bin, count(*) AS n FROM tr GROUP BY ALL),
succ AS (
    SELECT sensor_id, from_bin, to_bin
    FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id, from_bin ORDER BY n DESC, to_bin) AS rn FROM c)
    WHERE rn = 1
),
last AS (SELECT sensor_id, max(date) AS l, arg_max(bin, date) AS b FROM daily GROUP BY ALL),
chain(sensor_id, step, l, b) AS (
    SELECT sensor_id, 0, l, b FROM last
    UNION ALL
    SELECT chain.sensor_id, step + 1, l, coalesce(succ.to_bin, chain.b)
    FROM chain LEFT JOIN succ ON succ.sensor_id = chain.sensor_id AND succ.from_bin = chain.b
    WHERE step < 7
)
SELECT sensor_id, CAST(step AS INTEGER) AS step, l + step AS date, b AS bin FROM chain WHERE step >= 1
