-- Growth of each month's own profit over the previous month with sales.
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
, monthly AS (SELECT ymd AS month, sum(profit) AS total_profit FROM sales GROUP BY 1)
, prev AS (SELECT *, lag(total_profit) OVER (ORDER BY month) AS p FROM monthly)
SELECT month, total_profit,
       CASE WHEN p IS NULL OR p = 0 THEN NULL
            ELSE CAST(total_profit - p AS DOUBLE) / abs(CAST(p AS DOUBLE)) * 100 END AS growth_pct
FROM prev
