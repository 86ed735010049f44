-- plan_revenue_by_month: reference result in DuckDB SQL over the input tables.
-- needs: held_plans
WITH revenue AS (
  SELECT month_end, plan_name, count(*) AS customer_count,
         CAST(sum(price * 100 * if(plan_id = 3, 1, 12)) AS HUGEINT) AS cents_in_twelve_months
  FROM held_plans JOIN plans USING (plan_id) WHERE price IS NOT NULL GROUP BY ALL)
SELECT month_end, plan_name, customer_count,
       CAST(CAST((2 * cents_in_twelve_months + 12) // 24 AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(18, 2)) AS monthly_revenue
FROM revenue
