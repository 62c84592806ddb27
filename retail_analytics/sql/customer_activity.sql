-- Every customer by the four months ending 2021-02, with window totals and the flags of earlier months.
WITH latest AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, line_item ORDER BY ingested_at DESC) = 1
), months AS ( -- what each customer bought in each of the four months, counted back from 2021-02
    SELECT customer_id, datediff('month', order_date, DATE '2021-02-01') AS ago, sum(quantity) AS units,
           sum((unit_price_usd - unit_cost_usd) * quantity) AS profit, sum(unit_price_usd * quantity) AS revenue
    FROM latest JOIN products USING (product_id) WHERE ago BETWEEN 0 AND 3 GROUP BY ALL
), held AS (
    SELECT customer_id, map(list(ago), list(units)) AS units, sum(profit) AS profit, sum(months.units) AS total
    FROM months GROUP BY customer_id
)
SELECT CAST(DATE '2021-02-01' - to_months(CAST(k AS INTEGER)) AS DATE) AS ymd, customer_id, profit AS total_profit,
       CAST(total AS BIGINT) AS total_quantity, CAST(coalesce(units[k], 0) AS BIGINT) AS quantity,
       CAST(coalesce(units[k] > 0, false) AS INTEGER) AS bought_this_month_flag,
       CAST(coalesce(units[k + 1] > 0, false) AS INTEGER) AS bought_1_month_flag,
       CAST(coalesce(units[k + 2] > 0, false) AS INTEGER) AS bought_2_month_flag,
       CAST(coalesce(units[k + 3] > 0, false) AS INTEGER) AS bought_3_month_flag
FROM customers LEFT JOIN held USING (customer_id), range(4) AS back(k)
