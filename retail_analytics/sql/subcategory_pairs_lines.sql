-- Ordered subcategory pairs over pairs of lines of one order (higher product id first).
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
, pairs AS (
    SELECT a.subcategory AS subcategory_1, b.subcategory AS subcategory_2, count(*) AS num_appearances_together
    FROM sales a JOIN sales b ON a.order_id = b.order_id AND a.product_id > b.product_id
    GROUP BY 1, 2
)
SELECT *, CAST(rank() OVER (ORDER BY num_appearances_together DESC) AS INTEGER) AS rank_pair FROM pairs
