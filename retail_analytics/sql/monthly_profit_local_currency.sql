-- Monthly profit per paying currency, in USD and converted; repeated rate rows count once.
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
, r AS (SELECT DISTINCT date, currency, exchange_rate FROM fx_rates)
SELECT s.ymd, upper(trim(s.currency_code)) AS currency, sum(s.profit) AS total_profit_usd,
       sum(s.profit * r.exchange_rate) AS total_profit_local, count(*) AS num_lines
FROM sales s JOIN r ON r.date = s.order_date AND r.currency = upper(trim(s.currency_code))
GROUP BY 1, 2
