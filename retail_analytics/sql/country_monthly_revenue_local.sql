-- Monthly revenue per customer country and paying currency.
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
SELECT s.ymd, c.country, r.currency, sum(s.revenue) AS revenue_usd,
       sum(s.revenue * r.exchange_rate) AS revenue_local, count(*) AS num_lines
FROM sales s JOIN customers c ON c.customer_id = s.customer_id
JOIN fx_rates r ON r.date = s.order_date AND r.currency = upper(trim(s.currency_code))
GROUP BY 1, 2, 3
