-- Order days after which a customer bought nothing for three months, from all lines at once.
WITH lines AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, line_item ORDER BY ingested_at DESC) AS _rn
        FROM order_lines) WHERE _rn = 1
), days AS (
    SELECT DISTINCT customer_id, order_date FROM lines
), dated AS (
    SELECT customer_id, order_date AS last_order_date, CAST(order_date + INTERVAL 3 MONTH AS DATE) AS lapse_date,
           lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS return_date
    FROM days
)
SELECT * FROM dated
WHERE lapse_date <= (SELECT max(order_date) FROM lines) AND (return_date IS NULL OR return_date > lapse_date)
