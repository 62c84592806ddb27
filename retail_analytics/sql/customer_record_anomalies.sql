-- Customer records with missing or odd values, one row per issue.
WITH forms AS (SELECT DISTINCT trim(country) AS t FROM customers WHERE trim(country) <> upper(trim(country)))
SELECT customer_id, 'no_birthday' AS issue, CAST(NULL AS VARCHAR) AS value FROM customers WHERE birthday IS NULL
UNION ALL SELECT customer_id, 'future_birthday', CAST(birthday AS VARCHAR) FROM customers WHERE birthday > DATE '2021-02-28'
UNION ALL SELECT customer_id, 'gender_code', gender FROM customers WHERE gender IS NULL OR gender NOT IN ('Female', 'Male')
UNION ALL SELECT customer_id, 'name_blanks', name FROM customers WHERE name <> trim(name)
UNION ALL SELECT c.customer_id, 'country_form', c.country FROM customers c
WHERE c.country <> trim(c.country)
   OR EXISTS (SELECT 1 FROM forms f WHERE lower(f.t) = lower(trim(c.country)) AND f.t <> trim(c.country))
