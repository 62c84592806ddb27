-- Dashboard mart by month, product name and store location.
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
SELECT s.ymd, s.product_name, st.country, st.state, s.category, s.subcategory,
       sum(s.profit) AS total_profit, sum(s.revenue) AS total_revenue,
       count(DISTINCT s.order_id) AS total_orders
FROM sales s JOIN stores st ON st.store_id = s.store_id
GROUP BY 1, 2, 3, 4, 5, 6
