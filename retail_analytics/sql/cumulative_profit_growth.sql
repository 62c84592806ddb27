-- Running monthly profit and the exact rounded growth of the running total.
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
, cum AS (
    SELECT month, sum(total_profit) OVER (ORDER BY month) AS cumulative_profit FROM monthly
), prev AS (
    SELECT month, cumulative_profit, lag(cumulative_profit) OVER (ORDER BY month) AS p FROM cum
), growth AS (
    SELECT month, cumulative_profit,
           CASE WHEN p IS NULL OR p = 0 THEN NULL ELSE
             CAST(sign(CAST((cumulative_profit - p) * 10000 AS HUGEINT)) * sign(CAST(p * 100 AS HUGEINT))
                  * ((2 * abs(CAST((cumulative_profit - p) * 10000 AS HUGEINT)) + abs(CAST(p * 100 AS HUGEINT)))
                     // (2 * abs(CAST(p * 100 AS HUGEINT)))) AS BIGINT) END AS growth_mom
    FROM prev
)
SELECT month, cumulative_profit, growth_mom FROM growth
