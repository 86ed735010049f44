-- plan_mix_at_2020_end: reference result in DuckDB SQL over the input tables.
WITH kept AS (SELECT * FROM subscriptions WHERE start_date <= DATE '2020-12-31'),
ranked AS (SELECT customer_id, plan_id,
                  row_number() OVER (PARTITION BY customer_id
                                     ORDER BY start_date DESC, plan_id DESC NULLS LAST) AS rn
           FROM kept),
t AS (SELECT COUNT(DISTINCT customer_id) AS d FROM kept),
g AS (SELECT p.plan_name, COUNT(*) AS n FROM ranked r JOIN plans p ON r.plan_id = p.plan_id
      WHERE rn = 1 GROUP BY p.plan_name)
SELECT plan_name, CAST(n AS BIGINT) AS customer_count, CAST(sign((CAST(n AS HUGEINT) * 1000)) * sign(CAST(d AS HUGEINT)) * ((2 * abs((CAST(n AS HUGEINT) * 1000)) + abs(CAST(d AS HUGEINT))) // nullif(2 * abs(CAST(d AS HUGEINT)), 0)) AS DOUBLE) / 10 AS percent_of_customers
FROM g, t
