-- Orders, units, first order and last delivery per buying customer.
WITH lines AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, line_item ORDER BY ingested_at DESC) AS _rn
        FROM order_lines) WHERE _rn = 1
)
SELECT c.customer_id, c.name, c.city, c.state, c.country, count(DISTINCT l.order_id) AS total_orders,
       CAST(sum(l.quantity) AS BIGINT) AS total_quantity, min(l.order_date) AS first_order_date,
       max(l.delivery_date) AS last_delivery_date
FROM lines l JOIN customers c ON c.customer_id = l.customer_id 
GROUP BY 1, 2, 3, 4, 5
