-- churn_after_trial: reference result in DuckDB SQL over the input tables.
WITH 
matched AS (SELECT s.customer_id, s.plan_id, s.start_date, p.plan_name
            FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id
                                        ORDER BY start_date ASC NULLS FIRST, plan_id ASC) AS rn
           FROM matched),
c AS (SELECT COUNT(*) FILTER (WHERE rn = 2 AND plan_name = 'churn') AS n FROM ranked),
t AS (SELECT COUNT(DISTINCT customer_id) AS d FROM subscriptions)
SELECT CAST(n AS BIGINT) AS churned_after_trial_customers,
       CAST(sign((CAST(n AS HUGEINT) * 100)) * sign(CAST(d AS HUGEINT)) * ((2 * abs((CAST(n AS HUGEINT) * 100)) + abs(CAST(d AS HUGEINT))) // nullif(2 * abs(CAST(d AS HUGEINT)), 0)) AS DOUBLE) / 1 AS percent_churn_after_trial
FROM c, t
