-- churn_events_by_month: reference result in DuckDB SQL over the input tables.
SELECT strftime(start_date, '%Y-%m-01') AS month, CAST(COUNT(*) AS BIGINT) AS churn_events,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS churned_customers
FROM subscriptions WHERE plan_id = 4 GROUP BY 1
