-- Zero-priced, below-cost and name-sharing products with their current lines and units.
WITH lines AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, line_item ORDER BY ingested_at DESC) AS _rn
        FROM order_lines) WHERE _rn = 1
)
, shared AS (SELECT rtrim(product_name, ' ') AS n FROM products GROUP BY 1 HAVING count(DISTINCT product_id) > 1)
, f AS (
    SELECT p.*, CASE WHEN unit_price_usd = 0 THEN 'zero_price' WHEN unit_price_usd < unit_cost_usd THEN 'below_cost'
                     WHEN rtrim(product_name, ' ') IN (SELECT n FROM shared) THEN 'shared_name' END AS issue
    FROM products p
)
SELECT f.product_id, f.product_name, f.unit_cost_usd, f.unit_price_usd, f.issue,
       count(l.product_id) AS num_lines, CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS units
FROM f LEFT JOIN lines l ON l.product_id = f.product_id
WHERE f.issue IS NOT NULL GROUP BY 1, 2, 3, 4, 5
