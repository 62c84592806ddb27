-- Online against in-store revenue per month.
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
, m AS (
    SELECT ymd, coalesce(sum(revenue) FILTER (WHERE store_id = 0), 0) AS online_revenue,
           coalesce(sum(revenue) FILTER (WHERE store_id <> 0), 0) AS store_revenue
    FROM sales GROUP BY 1
)
SELECT ymd, online_revenue, store_revenue,
       CASE WHEN online_revenue + store_revenue = 0 THEN NULL
            ELSE CAST(online_revenue AS DOUBLE) / CAST(online_revenue + store_revenue AS DOUBLE) END AS online_share
FROM m
