-- trial_cohort_conversion: reference result in DuckDB SQL over the input tables.
WITH 
known AS (SELECT * FROM subscriptions WHERE plan_id IS NOT NULL AND start_date IS NOT NULL),
trials AS (SELECT customer_id, min(start_date) AS trial_date FROM known WHERE plan_id = 0 GROUP BY 1),
nexts AS (SELECT t.customer_id, k.plan_id,
                 row_number() OVER (PARTITION BY t.customer_id ORDER BY k.start_date, k.plan_id) AS rn
          FROM trials t JOIN known k ON k.customer_id = t.customer_id AND k.start_date > t.trial_date),
cohort AS (SELECT t.customer_id, strftime(t.trial_date, '%Y-%m-01') AS cohort_month, n.plan_id AS next_plan_id
           FROM trials t LEFT JOIN nexts n ON n.customer_id = t.customer_id AND n.rn = 1),
g AS (SELECT cohort_month, next_plan_id, COUNT(DISTINCT customer_id) AS customers FROM cohort GROUP BY 1, 2)
SELECT cohort_month, next_plan_id, CAST(customers AS BIGINT) AS customers,
       CAST(sign((CAST(customers AS HUGEINT) * 1000)) * sign(CAST(SUM(customers) OVER (PARTITION BY cohort_month) AS HUGEINT)) * ((2 * abs((CAST(customers AS HUGEINT) * 1000)) + abs(CAST(SUM(customers) OVER (PARTITION BY cohort_month) AS HUGEINT))) // nullif(2 * abs(CAST(SUM(customers) OVER (PARTITION BY cohort_month) AS HUGEINT)), 0)) AS DOUBLE) / 10 AS percent_of_cohort
FROM g
