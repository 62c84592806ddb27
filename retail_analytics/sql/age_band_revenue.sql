-- Lifetime revenue, profit and buyers per age band and gender.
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
, a AS (SELECT *, (20210228 - (year(birthday) * 10000 + month(birthday) * 100 + day(birthday))) // 10000 AS age FROM customers)
SELECT CASE WHEN age >= 56 THEN '56+' WHEN age >= 46 THEN '46-55' WHEN age >= 36 THEN '36-45'
                 WHEN age >= 26 THEN '26-35' WHEN age >= 18 THEN '18-25' ELSE '0-17' END AS age_group, a.gender, count(DISTINCT a.customer_id) AS num_buyers,
       sum(s.revenue) AS total_revenue, sum(s.profit) AS total_profit
FROM sales s JOIN a ON a.customer_id = s.customer_id GROUP BY 1, 2
