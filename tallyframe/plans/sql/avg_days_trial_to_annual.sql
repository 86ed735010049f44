-- avg_days_trial_to_annual: reference result in DuckDB SQL over the input tables.
WITH 
pairs AS (SELECT date_diff('day', t.start_date, a.start_date) AS gap
          FROM subscriptions t JOIN subscriptions a ON t.customer_id = a.customer_id
          WHERE t.plan_id = 0 AND a.plan_id = 3)
SELECT CAST(sign(CAST(SUM(gap) AS HUGEINT)) * sign(CAST(COUNT(gap) AS HUGEINT)) * ((2 * abs(CAST(SUM(gap) AS HUGEINT)) + abs(CAST(COUNT(gap) AS HUGEINT))) // nullif(2 * abs(CAST(COUNT(gap) AS HUGEINT)), 0)) AS DOUBLE) / 1 AS average_days_from_trial_to_annual FROM pairs
