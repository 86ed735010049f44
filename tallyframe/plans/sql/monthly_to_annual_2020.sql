-- monthly_to_annual_2020: reference result in DuckDB SQL over the input tables.
SELECT CAST(COUNT(DISTINCT a.customer_id) AS BIGINT) AS annual_upgrade_customers
FROM subscriptions a
JOIN subscriptions m ON m.customer_id = a.customer_id AND m.start_date < a.start_date
WHERE a.plan_id = 3 AND year(a.start_date) = 2020 AND m.plan_id IN (1, 2)
