-- Order-to-delivery days per order month and channel.
WITH lines AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, line_item ORDER BY ingested_at DESC) AS _rn
        FROM order_lines) WHERE _rn = 1
)
, t AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS ymd,
           CASE WHEN store_id = 0 THEN 'online' ELSE 'store' END AS channel,
           delivery_date, order_date, date_diff('day', order_date, delivery_date) AS days
    FROM lines WHERE delivery_date IS NOT NULL
)
SELECT ymd, channel, count(*) FILTER (WHERE delivery_date >= order_date) AS num_lines,
       avg(days) FILTER (WHERE delivery_date >= order_date) AS avg_days,
       CAST(max(days) FILTER (WHERE delivery_date >= order_date) AS INTEGER) AS max_days,
       count(*) FILTER (WHERE delivery_date < order_date) AS num_inconsistent
FROM t GROUP BY 1, 2
HAVING count(*) FILTER (WHERE delivery_date >= order_date) > 0
