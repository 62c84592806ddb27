-- Distinct known buying customers per month.
WITH lines AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, line_item ORDER BY ingested_at DESC) AS _rn
        FROM order_lines) WHERE _rn = 1
)
SELECT CAST(date_trunc('month', l.order_date) AS DATE) AS ymd, count(DISTINCT l.customer_id) AS num_unique_customers
FROM lines l JOIN customers c ON c.customer_id = l.customer_id GROUP BY 1
