-- Active customers by first-purchase month and activity month.
WITH lines AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, line_item ORDER BY ingested_at DESC) AS _rn
        FROM order_lines) WHERE _rn = 1
)
, act AS (SELECT DISTINCT l.customer_id, CAST(date_trunc('month', l.order_date) AS DATE) AS ymd
          FROM lines l JOIN customers c ON c.customer_id = l.customer_id)
, reg AS (SELECT customer_id, min(ymd) AS reg_date FROM act GROUP BY 1)
, cells AS (
    SELECT r.reg_date, a.ymd, count(*) AS num_active_customers,
           CAST(date_diff('month', r.reg_date, a.ymd) AS INTEGER) AS passed_month
    FROM act a JOIN reg r USING (customer_id) GROUP BY 1, 2)
SELECT reg_date, ymd, num_active_customers, passed_month FROM cells
