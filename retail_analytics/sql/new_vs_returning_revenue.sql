-- Monthly revenue of customers in their first buying month against returning ones.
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
, reg AS (SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS reg_date FROM lines GROUP BY 1)
SELECT s.ymd,
       coalesce(sum(s.revenue) FILTER (WHERE s.ymd = r.reg_date), 0) AS new_revenue,
       coalesce(sum(s.revenue) FILTER (WHERE s.ymd <> r.reg_date), 0) AS returning_revenue,
       count(DISTINCT s.customer_id) FILTER (WHERE s.ymd = r.reg_date) AS new_customers,
       count(DISTINCT s.customer_id) FILTER (WHERE s.ymd <> r.reg_date) AS returning_customers
FROM sales s JOIN reg r USING (customer_id) GROUP BY 1
