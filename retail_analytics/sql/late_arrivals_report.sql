-- Late-arriving distinct rows per UTC ingestion month.
WITH r AS (SELECT DISTINCT * FROM order_lines),
t AS (SELECT *, CAST(timezone('UTC', ingested_at) AS DATE) AS day FROM r)
SELECT CAST(date_trunc('month', day) AS DATE) AS ingest_month, count(*) AS num_rows,
       count(*) FILTER (WHERE date_diff('day', order_date, day) >= 30) AS num_late,
       CAST(max(date_diff('day', order_date, day)) AS INTEGER) AS max_lag_days,
       min(order_date) FILTER (WHERE date_diff('day', order_date, day) >= 30) AS oldest_order_date
FROM t GROUP BY 1
