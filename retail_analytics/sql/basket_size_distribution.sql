-- Orders per number of lines, with units per order.
WITH lines AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, line_item ORDER BY ingested_at DESC) AS _rn
        FROM order_lines) WHERE _rn = 1
)
, o AS (SELECT order_id, count(*) AS num_lines, sum(quantity) AS units FROM lines GROUP BY 1)
SELECT CAST(num_lines AS INTEGER) AS num_lines, count(*) AS num_orders, avg(units) AS avg_units,
       CAST(max(units) AS BIGINT) AS max_units
FROM o GROUP BY 1
