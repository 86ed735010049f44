-- monthly_trial_starts: reference result in DuckDB SQL over the input tables.
SELECT strftime(start_date, '%Y-%m-01') AS month, CAST(COUNT(*) AS BIGINT) AS trial_starts
FROM subscriptions WHERE plan_id = 0 GROUP BY 1
