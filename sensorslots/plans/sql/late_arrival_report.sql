-- Per load batch: rows, dated rows, late rows and the largest lag.
WITH l AS (
    SELECT batch_id, "timestamp",
           CAST(floor((epoch_us(received_at) - epoch_us("timestamp")) / 1000000.0) AS BIGINT) AS lag
    FROM readings
)
SELECT batch_id, count(*) AS rows, count("timestamp") AS dated_rows,
       count(*) FILTER (WHERE lag > 3600) AS late_rows, max(lag) AS max_lag_seconds
FROM l GROUP BY ALL
