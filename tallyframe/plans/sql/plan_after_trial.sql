-- plan_after_trial: reference result in DuckDB SQL over the input tables.
WITH 
matched AS (SELECT s.customer_id, s.plan_id, s.start_date, p.plan_name
            FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id
                                        ORDER BY start_date ASC NULLS FIRST, plan_id ASC) AS rn
           FROM matched),
t AS (SELECT COUNT(DISTINCT customer_id) AS d FROM matched),
g AS (SELECT plan_name, COUNT(*) AS n FROM ranked WHERE rn = 2 GROUP BY plan_name)
SELECT plan_name, CAST(n AS BIGINT) AS customer_count, CAST(sign((CAST(n AS HUGEINT) * 1000)) * sign(CAST(d AS HUGEINT)) * ((2 * abs((CAST(n AS HUGEINT) * 1000)) + abs(CAST(d AS HUGEINT))) // nullif(2 * abs(CAST(d AS HUGEINT)), 0)) AS DOUBLE) / 10 AS customer_percent
FROM g, t
