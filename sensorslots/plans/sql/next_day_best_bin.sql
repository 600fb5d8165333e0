-- Next day's best bin from the last ten days' transitions.
WITH r AS (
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
last AS (SELECT sensor_id, max(date) AS l, arg_max(bin, date) AS last_bin FROM daily GROUP BY ALL),
w AS (
    SELECT tr.sensor_id, to_bin, count(*) AS n
    FROM tr JOIN last ON tr.sensor_id = last.sensor_id
    WHERE from_bin = last_bin AND to_date BETWEEN l - 9 AND l
    GROUP BY ALL
),
pick AS (SELECT sensor_id, to_bin, n FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY n DESC, to_bin) AS rn FROM w) WHERE rn = 1)
SELECT last.sensor_id, l + 1 AS next_date, last_bin, coalesce(pick.to_bin, last_bin) AS predicted_bin,
       coalesce(pick.n, 0) AS support
FROM last LEFT JOIN pick ON last.sensor_id = pick.sensor_id
