-- Category revenue, profit and share of the month's revenue.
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
, c AS (SELECT ymd, category, sum(revenue) AS total_revenue, sum(profit) AS total_profit FROM sales GROUP BY 1, 2)
SELECT ymd, category, total_revenue, total_profit,
       CASE WHEN sum(total_revenue) OVER (PARTITION BY ymd) = 0 THEN NULL
            ELSE CAST(total_revenue AS DOUBLE) / CAST(sum(total_revenue) OVER (PARTITION BY ymd) AS DOUBLE) END AS revenue_share
FROM c
