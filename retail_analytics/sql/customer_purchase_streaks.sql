-- Longest and current runs of consecutive buying months up to 2021-02.
WITH lines AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, line_item ORDER BY ingested_at DESC) AS _rn
        FROM order_lines) WHERE _rn = 1
), sales AS (
    SELECT l.*, CAST(date_trunc('month', l.order_date) AS DATE) AS ymd,
           (p.unit_price_usd - p.unit_cost_usd) * l.quantity AS profit,
           p.unit_price_usd * l.quantity AS revenue
    FROM lines l JOIN products p ON p.product_id = l.product_id
)
, b AS (
    SELECT customer_id, year(ymd) * 12 + month(ymd) AS idx FROM sales
    WHERE order_date < DATE '2021-03-01' AND customer_id IN (SELECT customer_id FROM customers)
    GROUP BY customer_id, ymd HAVING sum(quantity) > 0
)
, runs AS (SELECT customer_id, idx - row_number() OVER (PARTITION BY customer_id ORDER BY idx) AS g, idx FROM b)
, r AS (SELECT customer_id, g, count(*) AS len, max(idx) AS last FROM runs GROUP BY 1, 2)
SELECT customer_id, CAST(sum(len) AS BIGINT) AS active_months, CAST(max(len) AS INTEGER) AS longest_streak,
       CAST(coalesce(max(len) FILTER (WHERE last = 2021 * 12 + 2), 0) AS INTEGER) AS current_streak,
       coalesce(max(len) FILTER (WHERE last = 2021 * 12 + 2), 0) >= 4 AS is_continuous
FROM r GROUP BY 1
