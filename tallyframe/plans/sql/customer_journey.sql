-- customer_journey: reference result in DuckDB SQL over the input tables.
SELECT s.customer_id, p.plan_name, p.price, s.start_date
FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
