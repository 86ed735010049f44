-- churn_rate: reference result in DuckDB SQL over the input tables.
WITH c AS (
  SELECT COUNT(DISTINCT customer_id) AS total,
         COUNT(DISTINCT CASE WHEN plan_id = 4 THEN customer_id END) AS churned
  FROM subscriptions)
SELECT CAST(total AS BIGINT) AS customer_count,
       CAST(sign((CAST(churned AS HUGEINT) * 1000)) * sign(CAST(total AS HUGEINT)) * ((2 * abs((CAST(churned AS HUGEINT) * 1000)) + abs(CAST(total AS HUGEINT))) // nullif(2 * abs(CAST(total AS HUGEINT)), 0)) AS DOUBLE) / 10 AS churned_customers_percent
FROM c
