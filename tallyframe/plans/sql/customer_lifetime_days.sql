-- customer_lifetime_days: reference result in DuckDB SQL over the input tables.
WITH
known AS (SELECT customer_id, plan_id, start_date FROM subscriptions
          WHERE plan_id IS NOT NULL AND start_date IS NOT NULL),
ranked AS (SELECT customer_id, plan_id, start_date,
                  row_number() OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS rn
           FROM known),
churns AS (SELECT customer_id, min(start_date) AS churn_date FROM known WHERE plan_id = 4 GROUP BY customer_id),
lives AS (SELECT r.plan_id AS first_plan_id, c.churn_date IS NOT NULL AS churned,
                 date_diff('day', r.start_date, coalesce(c.churn_date, (SELECT max(start_date) FROM known))) AS days
          FROM ranked r LEFT JOIN churns c ON r.customer_id IS NOT DISTINCT FROM c.customer_id
          WHERE r.rn = 1),
totals AS (SELECT first_plan_id, count(*) AS customers, count(*) FILTER (WHERE churned) AS churned_customers,
                  CAST(sum(days) AS HUGEINT) AS total_days
           FROM lives GROUP BY first_plan_id)
SELECT t.first_plan_id, p.plan_name AS first_plan_name, t.customers, t.churned_customers,
       CAST(sign(t.total_days) * ((20 * abs(t.total_days) + t.customers) // (2 * t.customers)) AS DOUBLE) / 10
         AS avg_lifetime_days
FROM totals t LEFT JOIN plans p ON t.first_plan_id = p.plan_id
