-- Lines whose customer, product or store is missing, per reference and order month.
WITH lines AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, line_item ORDER BY ingested_at DESC) AS _rn
        FROM order_lines) WHERE _rn = 1
)
, o AS (
    SELECT 'customer' AS reference, CAST(date_trunc('month', order_date) AS DATE) AS ymd, customer_id AS id FROM lines
    WHERE customer_id NOT IN (SELECT customer_id FROM customers)
    UNION ALL SELECT 'product', CAST(date_trunc('month', order_date) AS DATE), product_id FROM lines
    WHERE product_id NOT IN (SELECT product_id FROM products)
    UNION ALL SELECT 'store', CAST(date_trunc('month', order_date) AS DATE), store_id FROM lines
    WHERE store_id NOT IN (SELECT store_id FROM stores)
)
SELECT reference, ymd, count(*) AS num_lines, count(DISTINCT id) AS num_ids FROM o GROUP BY 1, 2
