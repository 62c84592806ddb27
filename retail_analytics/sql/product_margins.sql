-- Margin per product name, rounded half away from zero to six places.
WITH lines AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, line_item ORDER BY ingested_at DESC) AS _rn
        FROM order_lines) WHERE _rn = 1
), sales AS (
    SELECT l.*, p.product_name, p.category, p.subcategory, p.unit_cost_usd, p.unit_price_usd,
           CAST(date_trunc('month', l.order_date) AS DATE) AS ymd,
           p.unit_price_usd - p.unit_cost_usd AS unit_profit,
           (p.unit_price_usd - p.unit_cost_usd) * l.quantity AS profit,
           p.unit_price_usd * l.quantity AS revenue
    FROM lines l JOIN products p ON p.product_id = l.product_id
)
, agg AS (
    SELECT product_name, sum(profit) AS total_profit, sum(revenue) AS total_revenue,
           count(DISTINCT order_id) AS total_orders
    FROM sales GROUP BY 1
), cents AS (
    SELECT *, CAST(total_profit * 100 AS HUGEINT) * 1000000 AS a, CAST(total_revenue * 100 AS HUGEINT) AS b
    FROM agg
)
SELECT product_name,
       CASE WHEN b = 0 THEN NULL
            ELSE CAST(sign(a) * sign(b) * ((2 * abs(a) + abs(b)) // (2 * abs(b))) AS DOUBLE) / 1e6 END AS margin,
       total_profit, total_revenue, total_orders
FROM cents
