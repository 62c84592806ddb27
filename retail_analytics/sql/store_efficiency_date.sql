-- Top ten stores by converted profit per square metre.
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
, t AS (
    SELECT s.store_id, sum(s.profit * r.exchange_rate) AS total
    FROM sales s JOIN fx_rates r ON r.date = s.order_date GROUP BY 1
), j AS (
    SELECT t.store_id, st.country, st.state, st.square_meters, t.total,
           CASE WHEN st.square_meters IS NULL OR st.square_meters = 0 THEN NULL
                ELSE CAST(t.total AS DECIMAL(38,6)) / st.square_meters END AS ratio_approx,
           st.square_meters AS area
    FROM t JOIN stores st ON st.store_id = t.store_id
), ranked AS (
    SELECT j.*, (SELECT count(*) FROM j k WHERE
                   (j.area IS NULL OR j.area = 0) AND k.area IS NOT NULL AND k.area <> 0
                   OR (j.area IS NOT NULL AND j.area <> 0 AND k.area IS NOT NULL AND k.area <> 0
                       AND k.total * j.area > j.total * k.area)) + 1 AS rank_store
    FROM j
)
SELECT store_id, country, state, square_meters,
       round(total, 0) AS total_profit_local_currency,
       CASE WHEN area IS NULL OR area = 0 THEN NULL ELSE
         CAST(sign(CAST(total * 1000000 AS HUGEINT)) * ((2 * abs(CAST(total * 1000000 AS HUGEINT)) + CAST(area AS HUGEINT) * 1000000)
              // (2 * CAST(area AS HUGEINT) * 1000000)) AS DECIMAL(38,0)) END AS profit_per_square_meter,
       CAST(rank_store AS INTEGER) AS rank_store
FROM ranked ORDER BY rank_store, store_id LIMIT 10
