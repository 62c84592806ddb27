-- Point-in-time lifecycle segments for every as-of month from 2016-04 to 2021-02.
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
, known AS (SELECT l.* FROM lines l WHERE l.customer_id IN (SELECT customer_id FROM customers))
, first AS (SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS reg FROM known GROUP BY 1)
, monthly AS (SELECT customer_id, ymd, sum(quantity) AS q, sum(profit) AS p FROM sales
              WHERE customer_id IN (SELECT customer_id FROM customers) GROUP BY 1, 2)
, months AS (SELECT CAST(m AS DATE) AS m0 FROM range(DATE '2016-04-01', DATE '2021-02-02', INTERVAL 1 MONTH) t(m))
, pit AS (
    SELECT f.customer_id, mo.m0, f.reg,
           max(CASE WHEN x.ymd = mo.m0 AND x.q > 0 THEN 1 ELSE 0 END) AS b0,
           max(CASE WHEN x.ymd = mo.m0 - INTERVAL 1 MONTH AND x.q > 0 THEN 1 ELSE 0 END) AS b1,
           max(CASE WHEN x.ymd = mo.m0 - INTERVAL 2 MONTH AND x.q > 0 THEN 1 ELSE 0 END) AS b2,
           max(CASE WHEN x.ymd = mo.m0 - INTERVAL 3 MONTH AND x.q > 0 THEN 1 ELSE 0 END) AS b3,
           sum(x.p) AS total_profit
    FROM first f JOIN months mo ON f.reg <= mo.m0
    LEFT JOIN monthly x ON x.customer_id = f.customer_id AND x.ymd BETWEEN mo.m0 - INTERVAL 3 MONTH AND mo.m0
    GROUP BY 1, 2, 3
)
, lab AS (
    SELECT customer_id, m0, reg, total_profit,
           CASE WHEN b0 = 1 AND reg = m0 THEN 'new_customer'
                WHEN b0 = 1 AND b1 + b2 + b3 = 0 THEN 'revived_customer'
                WHEN b0 + b1 + b2 + b3 >= 2 THEN 'recurring_customer'
                WHEN b0 + b1 + b2 + b3 = 1 THEN 'recent_customer'
                ELSE 'churned_customer' END AS customer_type
    FROM pit
)
SELECT m0 AS as_of_month, customer_type, sum(total_profit) AS total_profit, count(*) AS num_customers
FROM lab GROUP BY 1, 2
