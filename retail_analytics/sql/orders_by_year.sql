-- Distinct orders per customer country and order year, 2016 to 2021.
WITH lines AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, line_item ORDER BY ingested_at DESC) AS _rn
        FROM order_lines) WHERE _rn = 1
)
SELECT c.country,
       count(DISTINCT l.order_id) FILTER (WHERE year(l.order_date) = 2016) AS num_orders_2016,
       count(DISTINCT l.order_id) FILTER (WHERE year(l.order_date) = 2017) AS num_orders_2017,
       count(DISTINCT l.order_id) FILTER (WHERE year(l.order_date) = 2018) AS num_orders_2018,
       count(DISTINCT l.order_id) FILTER (WHERE year(l.order_date) = 2019) AS num_orders_2019,
       count(DISTINCT l.order_id) FILTER (WHERE year(l.order_date) = 2020) AS num_orders_2020,
       count(DISTINCT l.order_id) FILTER (WHERE year(l.order_date) = 2021) AS num_orders_2021
FROM lines l JOIN customers c ON c.customer_id = l.customer_id GROUP BY 1
