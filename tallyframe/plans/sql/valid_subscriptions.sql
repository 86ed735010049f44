-- valid_subscriptions: reference result in DuckDB SQL over the input tables.
SELECT DISTINCT s.customer_id, s.plan_id, p.plan_name, s.start_date, s.recorded_at
FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
WHERE s.customer_id IS NOT NULL AND s.start_date IS NOT NULL
