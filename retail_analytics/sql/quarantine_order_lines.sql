-- Current line versions that break a validation rule, with the first rule broken.
WITH lines AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, line_item ORDER BY ingested_at DESC) AS _rn
        FROM order_lines) WHERE _rn = 1
)
, r AS (
    SELECT l.*, CASE WHEN quantity <= 0 THEN 'bad_quantity'
                     WHEN delivery_date < order_date THEN 'delivery_before_order'
                     WHEN customer_id NOT IN (SELECT customer_id FROM customers) THEN 'unknown_customer'
                     WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
                     WHEN store_id NOT IN (SELECT store_id FROM stores) THEN 'unknown_store' END AS reason
    FROM lines l
)
SELECT * FROM r WHERE reason IS NOT NULL
