-- One row per day from the first to the last order date.
WITH lines AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, line_item ORDER BY ingested_at DESC) AS _rn
        FROM order_lines) WHERE _rn = 1
)
, d AS (SELECT CAST(x AS DATE) AS ymd FROM (SELECT range(min(order_date), max(order_date) + INTERVAL 1 DAY, INTERVAL 1 DAY) AS r FROM lines), unnest(r) AS t(x))
SELECT ymd, CAST(day(ymd) AS INTEGER) AS day, dayofweek(ymd) IN (0, 6) AS is_weekend, CAST(month(ymd) AS INTEGER) AS month,
       monthname(ymd) AS month_name, CAST(weekofyear(ymd) AS INTEGER) AS week, CAST(dayofweek(ymd) + 1 AS INTEGER) AS weekday,
       dayname(ymd) AS weekday_name, CAST(year(ymd) AS INTEGER) AS year
FROM d
