-- subscriber_retention_by_cohort: reference result in DuckDB SQL over the input tables.
-- needs: held_plans
WITH firsts AS (
  SELECT customer_id, last_day(min(start_date)) AS cohort
  FROM subscriptions WHERE plan_id IN (1, 2, 3) AND start_date IS NOT NULL GROUP BY customer_id),
counted AS (
  SELECT cohort, month_end, count(*) AS cohort_customers, count(*) FILTER (plan_id IN (1, 2, 3)) AS paying_customers
  FROM firsts JOIN held_plans USING (customer_id) WHERE month_end >= cohort GROUP BY ALL)
SELECT strftime(cohort, '%Y-%m-01') AS cohort_month, CAST(datediff('month', cohort, month_end) AS INTEGER) AS months_since,
       cohort_customers, paying_customers,
       CAST((2000 * paying_customers + cohort_customers) // (2 * cohort_customers) AS DOUBLE) / 10 AS retention_percentage
FROM counted
