-- Customers by age band at 2021-02-28, gender, country and state.
WITH a AS (SELECT *, (20210228 - (year(birthday) * 10000 + month(birthday) * 100 + day(birthday))) // 10000 AS age FROM customers)
SELECT CASE WHEN age >= 56 THEN '56+' WHEN age >= 46 THEN '46-55' WHEN age >= 36 THEN '36-45'
                 WHEN age >= 26 THEN '26-35' WHEN age >= 18 THEN '18-25' ELSE '0-17' END AS age_group, gender, country, state, count(*) AS num_users
FROM a GROUP BY 1, 2, 3, 4
