-- Spend ranks of every customer in every month, from a full grid of customers and months.
WITH lines AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, line_item ORDER BY ingested_at DESC) AS _rn
        FROM order_lines) WHERE _rn = 1
), sums AS (
    SELECT customer_id, date_trunc('month', order_date) AS month, sum(unit_price_usd * quantity) AS revenue
    FROM lines LEFT JOIN products USING (product_id) GROUP BY ALL
), lifetime AS (
    SELECT sum(unit_price_usd * quantity) AS revenue, row_number() OVER (ORDER BY sum(unit_price_usd * quantity)) AS pos, count(*) OVER () AS n
    FROM lines JOIN products USING (product_id) GROUP BY customer_id
), months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM sums
), grid AS (
    SELECT m.month, s.customer_id, coalesce(sum(s.revenue), 0) AS revenue, bool_or(s.month = m.month) AS active
    FROM months m JOIN sums s ON s.month <= m.month GROUP BY ALL
), ranks AS (
    SELECT *, CASE WHEN revenue < (SELECT revenue FROM lifetime WHERE pos = floor(n * 0.01)) THEN 1
                   WHEN revenue > (SELECT revenue FROM lifetime WHERE pos = floor(n * 0.99)) THEN 3 ELSE 2 END AS r
    FROM grid
), compared AS (
    SELECT a.*, coalesce(a.r > b.r, false) AS up
    FROM ranks a LEFT JOIN ranks b ON b.customer_id = a.customer_id AND b.month + INTERVAL 1 MONTH = a.month
)
SELECT CAST(month AS DATE) AS month, ['low', 'mid', 'high'][r] AS spend_rank, gender, country, count(*) AS num_customers,
       count(*) FILTER (active) AS num_active, count(*) FILTER (active) / count(*) AS active_rate, count(*) FILTER (up) AS num_rank_ups
FROM compared JOIN customers USING (customer_id) GROUP BY month, r, gender, country
