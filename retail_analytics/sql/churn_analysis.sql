-- Window profit and customers per lifecycle segment at 2021-02.
WITH latest AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY order_id, line_item ORDER BY ingested_at DESC) = 1
), months AS ( -- what each customer bought in each of the four months, counted back from 2021-02
    SELECT customer_id, datediff('month', order_date, DATE '2021-02-01') AS ago, sum(quantity) AS units,
           sum((unit_price_usd - unit_cost_usd) * quantity) AS profit, sum(unit_price_usd * quantity) AS revenue
    FROM latest JOIN products USING (product_id) WHERE ago BETWEEN 0 AND 3 GROUP BY ALL
), totals AS (
    SELECT customer_id, sum(profit) AS profit, sum(units) AS units, sum(revenue) AS revenue,
           count(*) FILTER (units > 0) AS active, coalesce(bool_or(ago = 0 AND units > 0), false) AS current
    FROM months GROUP BY ALL
), labelled AS (
    SELECT customer_id, profit, units, revenue,
           CASE WHEN current AND first_day BETWEEN DATE '2021-02-01' AND DATE '2021-02-28' THEN 'new_customer'
                WHEN current AND active = 1 THEN 'revived_customer'
                WHEN active > 1 THEN 'recurring_customer'
                WHEN active = 1 THEN 'recent_customer'
                ELSE 'churned_customer' END AS customer_type
    FROM (SELECT customer_id, min(order_date) AS first_day FROM latest GROUP BY ALL)
    SEMI JOIN customers USING (customer_id)
    LEFT JOIN totals USING (customer_id)
)
SELECT customer_type, sum(profit) AS total_profit, count(*) AS num_customers FROM labelled GROUP BY ALL
