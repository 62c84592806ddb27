-- Row count and main date range of each raw table.
SELECT 'order_lines' AS table_name, count(*) AS row_count, min(order_date) AS min_date, max(order_date) AS max_date FROM order_lines
UNION ALL SELECT 'customers', count(*), min(birthday), max(birthday) FROM customers
UNION ALL SELECT 'products', count(*), CAST(NULL AS DATE), CAST(NULL AS DATE) FROM products
UNION ALL SELECT 'stores', count(*), min(open_date), max(open_date) FROM stores
UNION ALL SELECT 'fx_rates', count(*), min(date), max(date) FROM fx_rates
