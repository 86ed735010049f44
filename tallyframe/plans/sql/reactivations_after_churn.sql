-- reactivations_after_churn: reference result in DuckDB SQL over the input tables.
WITH 
known AS (SELECT * FROM subscriptions WHERE plan_id IS NOT NULL AND start_date IS NOT NULL),
churns AS (SELECT customer_id, min(start_date) AS churn_date FROM known WHERE plan_id = 4 GROUP BY 1),
returns AS (SELECT c.customer_id, c.churn_date, k.start_date, k.plan_id,
                   row_number() OVER (PARTITION BY c.customer_id ORDER BY k.start_date, k.plan_id) AS rn
            FROM churns c JOIN known k ON k.customer_id = c.customer_id
             AND k.start_date > c.churn_date AND k.plan_id IN (0, 1, 2, 3))
SELECT customer_id, churn_date, start_date AS return_date, plan_id AS return_plan_id
FROM returns WHERE rn = 1
