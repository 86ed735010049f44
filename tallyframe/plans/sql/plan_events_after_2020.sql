-- plan_events_after_2020: reference result in DuckDB SQL over the input tables.
SELECT p.plan_name, CAST(COUNT(*) AS BIGINT) AS count_of_events
FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
WHERE year(s.start_date) > 2020 GROUP BY p.plan_name
