-- downgrades_2020: reference result in DuckDB SQL over the input tables.
SELECT p.customer_id, p.start_date AS pro_monthly_start, b.start_date AS basic_monthly_start
FROM subscriptions p
JOIN subscriptions b ON p.customer_id = b.customer_id AND p.start_date < b.start_date
WHERE p.plan_id = 2 AND b.plan_id = 1 AND year(b.start_date) = 2020
