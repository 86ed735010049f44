-- annual_plan_events_2020: reference result in DuckDB SQL over the input tables.
SELECT CAST(COUNT(*) AS BIGINT) AS annual_upgrade_customers
FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
WHERE p.plan_name = 'pro annual' AND year(s.start_date) = 2020
