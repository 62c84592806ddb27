-- Lines exported in several distinct versions.
WITH r AS (SELECT DISTINCT * FROM order_lines)
SELECT order_id, line_item, count(*) AS num_versions, min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at, arg_min(quantity, ingested_at) AS first_quantity,
       arg_max(quantity, ingested_at) AS last_quantity
FROM r GROUP BY 1, 2 HAVING count(*) >= 2
