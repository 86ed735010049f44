-- plan_transition_counts: reference result in DuckDB SQL over the input tables.
WITH 
events AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions
           WHERE plan_id IS NOT NULL AND start_date IS NOT NULL),
moves AS (SELECT customer_id, plan_id, lead(plan_id) OVER w AS next_plan,
                 lead(start_date) OVER w AS next_start
          FROM events WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id))
SELECT plan_id AS from_plan_id, next_plan AS to_plan_id,
       CAST(COUNT(*) AS BIGINT) AS transitions, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers
FROM moves WHERE next_start IS NOT NULL GROUP BY 1, 2
