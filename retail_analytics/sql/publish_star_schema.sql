-- Every current line with its customer's, store's and product's cleaned attributes, straight from the raw tables.
WITH lines AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, line_item ORDER BY ingested_at DESC) AS _rn
        FROM order_lines) WHERE _rn = 1
), names AS (
    SELECT regexp_replace(country, '^\s+|\s+$', '', 'g') AS name FROM customers
    UNION ALL SELECT regexp_replace(country, '^\s+|\s+$', '', 'g') FROM stores
), spellings AS (
    SELECT lower(name) AS key, name FROM names WHERE name <> '' GROUP BY lower(name), name
    QUALIFY row_number() OVER (PARTITION BY lower(name) ORDER BY count(*) DESC, name) = 1
)
SELECT l.order_id, l.line_item, l.order_date, l.customer_id, l.product_id, l.store_id,
       coalesce(cs.name, 'Unknown') AS customer_country,
       CASE WHEN lower(trim(c.gender)) IN ('f', 'female') THEN 'Female'
            WHEN lower(trim(c.gender)) IN ('m', 'male') THEN 'Male' ELSE 'Unknown' END AS gender,
       coalesce(ss.name, 'Unknown') AS store_country,
       coalesce(nullif(regexp_replace(p.category, '^\s+|\s+$', '', 'g'), ''), 'Unknown') AS category, l.quantity,
       p.unit_price_usd * l.quantity AS revenue, (p.unit_price_usd - p.unit_cost_usd) * l.quantity AS profit
FROM lines l LEFT JOIN customers c USING (customer_id) LEFT JOIN stores s USING (store_id) LEFT JOIN products p USING (product_id)
LEFT JOIN spellings cs ON cs.key = lower(regexp_replace(c.country, '^\s+|\s+$', '', 'g'))
LEFT JOIN spellings ss ON ss.key = lower(regexp_replace(s.country, '^\s+|\s+$', '', 'g'))
