-- Each order month's profit as known at every later month's end, each recomputed from the rows known then.
WITH bounds AS (
    SELECT min(date_trunc('month', order_date)) AS lo, date_trunc('month', max(ingested_at)) AS hi FROM order_lines
), reports AS (
    SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS report_month FROM bounds
), known AS (
    SELECT report_month, order_id, line_item, arg_max(order_date, ingested_at) AS order_date,
           arg_max(product_id, ingested_at) AS product_id, arg_max(quantity, ingested_at) AS quantity
    FROM reports JOIN order_lines ON ingested_at < report_month + INTERVAL 1 MONTH
    GROUP BY ALL
), totals AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, report_month,
           sum((unit_price_usd - unit_cost_usd) * quantity) AS total_profit, count(*) AS num_lines
    FROM known JOIN products USING (product_id)
    WHERE date_trunc('month', order_date) <= report_month
    GROUP BY ALL
)
SELECT t.month, t.report_month, t.total_profit, t.num_lines, t.total_profit - p.total_profit AS restated_by
FROM totals t LEFT JOIN totals p ON p.month = t.month AND p.report_month + INTERVAL 1 MONTH = t.report_month
