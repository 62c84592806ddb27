-- Natural-key checks of each raw table.
WITH k AS (
    SELECT 'order_lines' AS table_name, (SELECT count(*) FROM order_lines) AS row_count,
           (SELECT count(*) FROM (SELECT DISTINCT order_id, line_item FROM order_lines)) AS distinct_keys,
           (SELECT count(*) FROM (SELECT order_id, line_item FROM order_lines GROUP BY 1, 2 HAVING count(*) > 1)) AS repeated_keys,
           (SELECT count(*) FROM order_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS exact_repeat_rows
    UNION ALL SELECT 'customers', (SELECT count(*) FROM customers), (SELECT count(DISTINCT customer_id) FROM customers),
           (SELECT count(*) FROM (SELECT customer_id FROM customers GROUP BY 1 HAVING count(*) > 1)),
           (SELECT count(*) FROM customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers))
    UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(DISTINCT product_id) FROM products),
           (SELECT count(*) FROM (SELECT product_id FROM products GROUP BY 1 HAVING count(*) > 1)),
           (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products))
    UNION ALL SELECT 'stores', (SELECT count(*) FROM stores), (SELECT count(DISTINCT store_id) FROM stores),
           (SELECT count(*) FROM (SELECT store_id FROM stores GROUP BY 1 HAVING count(*) > 1)),
           (SELECT count(*) FROM stores) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stores))
    UNION ALL SELECT 'fx_rates', (SELECT count(*) FROM fx_rates),
           (SELECT count(*) FROM (SELECT DISTINCT date, currency FROM fx_rates)),
           (SELECT count(*) FROM (SELECT date, currency FROM fx_rates GROUP BY 1, 2 HAVING count(*) > 1)),
           (SELECT count(*) FROM fx_rates) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fx_rates))
)
SELECT * FROM k
