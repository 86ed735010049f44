-- frequent_plan_journeys: reference result in DuckDB SQL over the input tables.
-- needs: plan_intervals
-- Lists every ordered choice of two or more events of each customer.
WITH RECURSIVE choices AS (
  SELECT customer_id, seq, CAST(plan_id AS VARCHAR) AS journey, 1 AS plans FROM plan_intervals
  UNION
  SELECT c.customer_id, i.seq, c.journey || '>' || i.plan_id, c.plans + 1
  FROM choices AS c JOIN plan_intervals AS i ON i.customer_id = c.customer_id AND i.seq > c.seq),
customers AS (SELECT count(DISTINCT customer_id) AS n FROM plan_intervals)
SELECT journey, count(DISTINCT customer_id) AS customers,
       CAST((2000 * count(DISTINCT customer_id) + n) // (2 * n) AS DOUBLE) / 10 AS percent_of_customers
FROM choices, customers WHERE plans > 1 GROUP BY journey, n HAVING 100 * count(DISTINCT customer_id) >= n
