-- Line profit converted at every rate row of the order date.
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
SELECT s.order_id, s.line_item, s.order_date, s.customer_id, s.store_id, s.product_id, s.quantity, s.profit,
       r.currency, r.exchange_rate, s.profit * r.exchange_rate AS profit_local
FROM sales s JOIN fx_rates r ON r.date = s.order_date
