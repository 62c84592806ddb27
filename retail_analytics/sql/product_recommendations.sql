-- The ten products most like what each customer bought, scored pair by pair.
WITH lines AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, line_item ORDER BY ingested_at DESC) AS _rn
        FROM order_lines) WHERE _rn = 1
), bought AS (
    SELECT DISTINCT customer_id, product_id FROM lines JOIN products USING (product_id)
), buyers AS (
    SELECT product_id, count(*) AS n FROM bought GROUP BY product_id
), alike AS (
    SELECT x.product_id AS a, y.product_id AS b, count(*) / sqrt(any_value(p.n) * any_value(q.n)) AS alike
    FROM bought x JOIN bought y ON y.customer_id = x.customer_id AND y.product_id <> x.product_id
    JOIN buyers p ON p.product_id = x.product_id JOIN buyers q ON q.product_id = y.product_id
    GROUP BY x.product_id, y.product_id
), scores AS (
    SELECT customer_id, b AS product_id, round(sum(alike), 6) AS score
    FROM bought JOIN alike ON a = product_id
    GROUP BY customer_id, b
), ranked AS (
    SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS product_rank, product_id, score
    FROM scores s ANTI JOIN bought o ON o.customer_id = s.customer_id AND o.product_id = s.product_id
    WHERE score > 0
)
SELECT customer_id, CAST(product_rank AS INT) AS product_rank, product_id, score FROM ranked WHERE product_rank <= 10
