-- Order dates and currencies used by lines without any rate.
WITH lines AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, line_item ORDER BY ingested_at DESC) AS _rn
        FROM order_lines) WHERE _rn = 1
)
SELECT l.order_date, upper(trim(l.currency_code)) AS currency, count(*) AS num_lines
FROM lines l
WHERE l.currency_code IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM fx_rates r WHERE r.date = l.order_date AND r.currency = upper(trim(l.currency_code)))
GROUP BY 1, 2
