-- One profile row per buying customer with the exact spend position.
WITH lines AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, line_item ORDER BY ingested_at DESC) AS _rn
        FROM order_lines) WHERE _rn = 1
)
, agg AS (
    SELECT l.customer_id, count(DISTINCT l.order_id) AS total_orders, min(l.order_date) AS first_buy_date,
           CAST(coalesce(sum(CASE WHEN p.product_id IS NOT NULL THEN l.quantity END), 0) AS BIGINT) AS total_quantity,
           coalesce(sum(p.unit_price_usd * l.quantity), 0) AS total_revenue,
           coalesce(sum((p.unit_price_usd - p.unit_cost_usd) * l.quantity), 0) AS total_profit
    FROM lines l LEFT JOIN products p ON p.product_id = l.product_id GROUP BY 1
)
SELECT a.customer_id, c.name, c.country, a.first_buy_date, a.total_orders, a.total_quantity,
       a.total_revenue, a.total_profit, row_number() OVER (ORDER BY a.total_revenue, a.customer_id) AS spend_rank
FROM agg a JOIN customers c ON c.customer_id = a.customer_id
