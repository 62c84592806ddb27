-- Two most profitable products per customer country, ties kept.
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
, cp AS (
    SELECT c.country, s.product_id, sum(s.profit) AS profit
    FROM sales s JOIN customers c ON c.customer_id = s.customer_id GROUP BY 1, 2
), r AS (SELECT *, rank() OVER (PARTITION BY country ORDER BY profit DESC) AS rk FROM cp)
SELECT p.category, r.country, p.product_name, CAST(r.rk AS INTEGER) AS product_rank
FROM r JOIN products p ON p.product_id = r.product_id WHERE r.rk <= 2
