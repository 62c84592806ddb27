-- Subcategory sequences followed by one customer in twenty, grown from every way to follow them.
WITH RECURSIVE lines AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, line_item ORDER BY ingested_at DESC) AS _rn
        FROM order_lines) WHERE _rn = 1
), bought AS (
    SELECT DISTINCT customer_id, order_date, subcategory FROM lines JOIN products USING (product_id)
), total AS (
    SELECT count(DISTINCT customer_id) AS n FROM bought
), followed AS (
    SELECT customer_id, subcategory AS sequence, 1 AS num_steps, CAST(NULL AS VARCHAR) AS before, min(order_date) AS day,
           count(*) OVER (PARTITION BY subcategory) AS followers
    FROM bought GROUP BY customer_id, subcategory
    UNION ALL
    SELECT f.customer_id, f.sequence || ' > ' || b.subcategory, f.num_steps + 1, f.sequence, min(b.order_date),
           count(*) OVER (PARTITION BY f.sequence || ' > ' || b.subcategory)
    FROM followed f JOIN bought b ON b.customer_id = f.customer_id AND b.order_date > f.day
    WHERE f.followers * 20 >= (SELECT n FROM total)
    GROUP BY f.customer_id, f.sequence, f.num_steps, b.subcategory
), counts AS (
    SELECT sequence, num_steps, before, count(*) AS num_customers FROM followed GROUP BY ALL
)
SELECT c.sequence, c.num_steps, c.num_customers, c.num_customers / n AS support,
       c.num_customers / coalesce(p.num_customers, n) AS continuation
FROM counts c CROSS JOIN total LEFT JOIN counts p ON p.sequence = c.before
WHERE c.num_customers * 20 >= n
