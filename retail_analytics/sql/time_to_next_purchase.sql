-- The product-limit estimate of the wait after each purchase, by counting waits for every row.
WITH lines AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, line_item ORDER BY ingested_at DESC) AS _rn
        FROM order_lines) WHERE _rn = 1
), purchases AS (
    SELECT customer_id, order_date, row_number() OVER w AS purchase_number, lead(order_date) OVER w AS next_date
    FROM (SELECT DISTINCT customer_id, order_date FROM lines)
    WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)
), waits AS (
    SELECT purchase_number, next_date IS NOT NULL AS returned,
           coalesce(next_date, (SELECT max(order_date) FROM lines)) - order_date AS days
    FROM purchases
), steps AS (
    SELECT e.purchase_number, e.days, count(*) AS num_waiting, count(*) FILTER (w.returned AND w.days = e.days) AS num_returned
    FROM (SELECT DISTINCT purchase_number, days FROM waits WHERE returned) e
    JOIN waits w ON w.purchase_number = e.purchase_number AND w.days >= e.days
    GROUP BY ALL
)
SELECT CAST(purchase_number AS INT) AS purchase_number, CAST(days AS INT) AS days, num_waiting, num_returned,
       product(1 - num_returned / num_waiting) OVER (PARTITION BY purchase_number ORDER BY days) AS share_waiting
FROM steps
