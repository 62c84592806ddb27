-- Rows and nulls per column of each raw table, with the declared Spark type.
SELECT 'order_lines' AS table_name, 'order_id' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "order_id" IS NULL) AS null_count FROM order_lines
UNION ALL SELECT 'order_lines' AS table_name, 'line_item' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "line_item" IS NULL) AS null_count FROM order_lines
UNION ALL SELECT 'order_lines' AS table_name, 'order_date' AS column_name, 'date' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "order_date" IS NULL) AS null_count FROM order_lines
UNION ALL SELECT 'order_lines' AS table_name, 'delivery_date' AS column_name, 'date' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "delivery_date" IS NULL) AS null_count FROM order_lines
UNION ALL SELECT 'order_lines' AS table_name, 'customer_id' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "customer_id" IS NULL) AS null_count FROM order_lines
UNION ALL SELECT 'order_lines' AS table_name, 'store_id' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "store_id" IS NULL) AS null_count FROM order_lines
UNION ALL SELECT 'order_lines' AS table_name, 'product_id' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "product_id" IS NULL) AS null_count FROM order_lines
UNION ALL SELECT 'order_lines' AS table_name, 'quantity' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "quantity" IS NULL) AS null_count FROM order_lines
UNION ALL SELECT 'order_lines' AS table_name, 'currency_code' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "currency_code" IS NULL) AS null_count FROM order_lines
UNION ALL SELECT 'order_lines' AS table_name, 'ingested_at' AS column_name, 'timestamp' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "ingested_at" IS NULL) AS null_count FROM order_lines
UNION ALL SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "customer_id" IS NULL) AS null_count FROM customers
UNION ALL SELECT 'customers' AS table_name, 'gender' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "gender" IS NULL) AS null_count FROM customers
UNION ALL SELECT 'customers' AS table_name, 'name' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "name" IS NULL) AS null_count FROM customers
UNION ALL SELECT 'customers' AS table_name, 'city' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "city" IS NULL) AS null_count FROM customers
UNION ALL SELECT 'customers' AS table_name, 'state_code' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "state_code" IS NULL) AS null_count FROM customers
UNION ALL SELECT 'customers' AS table_name, 'state' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "state" IS NULL) AS null_count FROM customers
UNION ALL SELECT 'customers' AS table_name, 'zip_code' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "zip_code" IS NULL) AS null_count FROM customers
UNION ALL SELECT 'customers' AS table_name, 'country' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "country" IS NULL) AS null_count FROM customers
UNION ALL SELECT 'customers' AS table_name, 'continent' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "continent" IS NULL) AS null_count FROM customers
UNION ALL SELECT 'customers' AS table_name, 'birthday' AS column_name, 'date' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "birthday" IS NULL) AS null_count FROM customers
UNION ALL SELECT 'products' AS table_name, 'product_id' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "product_id" IS NULL) AS null_count FROM products
UNION ALL SELECT 'products' AS table_name, 'product_name' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "product_name" IS NULL) AS null_count FROM products
UNION ALL SELECT 'products' AS table_name, 'brand' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "brand" IS NULL) AS null_count FROM products
UNION ALL SELECT 'products' AS table_name, 'color' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "color" IS NULL) AS null_count FROM products
UNION ALL SELECT 'products' AS table_name, 'unit_cost_usd' AS column_name, 'decimal(12,2)' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "unit_cost_usd" IS NULL) AS null_count FROM products
UNION ALL SELECT 'products' AS table_name, 'unit_price_usd' AS column_name, 'decimal(12,2)' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "unit_price_usd" IS NULL) AS null_count FROM products
UNION ALL SELECT 'products' AS table_name, 'subcategory_id' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "subcategory_id" IS NULL) AS null_count FROM products
UNION ALL SELECT 'products' AS table_name, 'subcategory' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "subcategory" IS NULL) AS null_count FROM products
UNION ALL SELECT 'products' AS table_name, 'category_id' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "category_id" IS NULL) AS null_count FROM products
UNION ALL SELECT 'products' AS table_name, 'category' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "category" IS NULL) AS null_count FROM products
UNION ALL SELECT 'stores' AS table_name, 'store_id' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "store_id" IS NULL) AS null_count FROM stores
UNION ALL SELECT 'stores' AS table_name, 'country' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "country" IS NULL) AS null_count FROM stores
UNION ALL SELECT 'stores' AS table_name, 'state' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "state" IS NULL) AS null_count FROM stores
UNION ALL SELECT 'stores' AS table_name, 'square_meters' AS column_name, 'int' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "square_meters" IS NULL) AS null_count FROM stores
UNION ALL SELECT 'stores' AS table_name, 'open_date' AS column_name, 'date' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "open_date" IS NULL) AS null_count FROM stores
UNION ALL SELECT 'fx_rates' AS table_name, 'date' AS column_name, 'date' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "date" IS NULL) AS null_count FROM fx_rates
UNION ALL SELECT 'fx_rates' AS table_name, 'currency' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "currency" IS NULL) AS null_count FROM fx_rates
UNION ALL SELECT 'fx_rates' AS table_name, 'exchange_rate' AS column_name, 'decimal(10,4)' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE "exchange_rate" IS NULL) AS null_count FROM fx_rates
