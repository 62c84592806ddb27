-- Monthly profit against the same month one year earlier.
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
, m AS (SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
               sum(profit) AS total_profit FROM sales GROUP BY 1, 2)
SELECT a.year, a.month, a.total_profit, b.total_profit AS prior_year_profit,
       CASE WHEN b.total_profit IS NULL OR b.total_profit = 0 THEN NULL
            ELSE CAST(a.total_profit - b.total_profit AS DOUBLE) / abs(CAST(b.total_profit AS DOUBLE)) * 100 END AS yoy_pct
FROM m a LEFT JOIN m b ON b.year = a.year - 1 AND b.month = a.month
