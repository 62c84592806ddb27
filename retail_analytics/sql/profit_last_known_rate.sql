-- Profit at the latest rate on or before the order date, looked up line by line.
WITH lines AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, line_item ORDER BY ingested_at DESC) AS _rn
        FROM order_lines) WHERE _rn = 1
), sales AS (
    SELECT order_id, line_item, order_date, upper(trim(currency_code)) AS currency,
           (unit_price_usd - unit_cost_usd) * quantity AS profit
    FROM lines JOIN products USING (product_id)
), rates AS (
    SELECT DISTINCT currency, date, exchange_rate FROM fx_rates
)
SELECT s.*, r.date AS rate_date, r.exchange_rate, s.profit * r.exchange_rate AS profit_local
FROM sales s ASOF LEFT JOIN rates r ON r.currency = s.currency AND r.date <= s.order_date
