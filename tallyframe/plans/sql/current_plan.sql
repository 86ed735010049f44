-- current_plan: reference result in DuckDB SQL over the input tables.
WITH ranked AS (
  SELECT customer_id, plan_id, start_date,
         row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, plan_id DESC) AS rn
  FROM subscriptions WHERE plan_id IS NOT NULL AND start_date IS NOT NULL)
SELECT r.customer_id, r.plan_id, p.plan_name, r.start_date
FROM ranked r LEFT JOIN plans p ON r.plan_id = p.plan_id WHERE rn = 1
