-- First order date and month per customer id on the lines.
WITH lines AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, line_item ORDER BY ingested_at DESC) AS _rn
        FROM order_lines) WHERE _rn = 1
)
SELECT customer_id, min(order_date) AS first_buy_date, CAST(date_trunc('month', min(order_date)) AS DATE) AS reg_date
FROM lines GROUP BY 1
