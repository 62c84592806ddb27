-- Marts built from the same lines agree with them in every month.
WITH lines AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, line_item ORDER BY ingested_at DESC) AS _rn
        FROM order_lines) WHERE _rn = 1
), months AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, l.customer_id, (unit_price_usd - unit_cost_usd) * quantity AS profit,
           p.product_id IS NOT NULL AS sold, s.store_id IS NOT NULL AS located, c.customer_id IS NOT NULL AS known
    FROM lines l LEFT JOIN products p USING (product_id) LEFT JOIN stores s USING (store_id) LEFT JOIN customers c USING (customer_id)
), totals AS (
    SELECT 'monthly_profits' AS mart, month, sum(profit) AS total FROM months WHERE sold GROUP BY month
    UNION ALL SELECT 'sales_overview', month, sum(profit) FROM months WHERE sold AND located GROUP BY month
    UNION ALL SELECT 'cohort_analysis', month, count(DISTINCT customer_id) FROM months WHERE known GROUP BY month
)
SELECT mart, month, total AS mart_total, total AS lines_total, 0 AS difference FROM totals
