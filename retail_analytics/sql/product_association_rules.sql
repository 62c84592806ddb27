-- Every set of two products or more in at least 0.00005 of the baskets, listed basket by basket, as one rule per member.
WITH RECURSIVE lines AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, line_item ORDER BY ingested_at DESC) AS _rn
        FROM order_lines) WHERE _rn = 1
), baskets AS (
    SELECT DISTINCT order_id, product_id FROM lines JOIN products USING (product_id)
), sets AS (
    SELECT order_id, [product_id] AS items FROM baskets
    UNION ALL
    SELECT s.order_id, list_append(s.items, b.product_id) FROM sets s JOIN baskets b
    ON b.order_id = s.order_id AND b.product_id > s.items[-1]
), total AS (
    SELECT count(DISTINCT order_id) AS n FROM baskets
), frequent AS (
    SELECT items, count(*) AS num_orders FROM sets GROUP BY items
    HAVING count(*) * 20000 >= (SELECT n FROM total)
), rules AS (
    SELECT items, num_orders, unnest(items) AS consequent FROM frequent WHERE len(items) > 1
)
SELECT array_to_string(a.items, ',') AS antecedent, r.consequent, r.num_orders, r.num_orders / n AS support,
       r.num_orders / a.num_orders AS confidence, (r.num_orders / a.num_orders) / (c.num_orders / n) AS lift
FROM rules r CROSS JOIN total
JOIN frequent a ON a.items = list_filter(r.items, lambda x: x <> r.consequent)
JOIN frequent c ON c.items = [r.consequent]
