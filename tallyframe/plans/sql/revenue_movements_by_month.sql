-- revenue_movements_by_month: reference result in DuckDB SQL over the input tables.
-- needs: held_plans
-- Lists every customer at every month end and compares each with the one before.
WITH cents AS (
  SELECT month_end, customer_id, CAST(coalesce(price * 100 * if(plan_id = 3, 1, 12), 0) AS BIGINT) AS now
  FROM held_plans LEFT JOIN plans USING (plan_id)),
compared AS (
  SELECT *, coalesce(lag(now) OVER months, 0) AS before,
         coalesce(max(now) OVER (months ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS most
  FROM cents WINDOW months AS (PARTITION BY customer_id ORDER BY month_end)),
moved AS (
  SELECT month_end, now - before AS change,
         CASE WHEN before = 0 THEN if(most = 0, 'new', 'returning') WHEN now = 0 THEN 'lost' WHEN now > before THEN 'expansion' ELSE 'contraction' END AS movement
  FROM compared WHERE now <> before)
SELECT month_end, movement, count(*) AS customers,
       CAST(CAST(sign(sum(change)) * ((2 * abs(sum(change)) + 12) // 24) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(18, 2)) AS revenue_change
FROM moved GROUP BY month_end, movement
