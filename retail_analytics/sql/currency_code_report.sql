-- Stored currency codes, normal form, line counts and rate coverage.
WITH lines AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, line_item ORDER BY ingested_at DESC) AS _rn
        FROM order_lines) WHERE _rn = 1
)
SELECT currency_code, upper(trim(currency_code)) AS normalized_code, count(*) AS num_lines,
       coalesce(upper(trim(currency_code)) IN (SELECT currency FROM fx_rates), false) AS has_rates
FROM lines GROUP BY 1
