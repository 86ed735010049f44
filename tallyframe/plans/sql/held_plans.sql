-- held_plans: the plan that each customer holds at every month end since their first event.
WITH month_ends AS (
  SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(start_date)), max(start_date), INTERVAL 1 MONTH)) AS DATE)) AS month_end
  FROM subscriptions)
SELECT month_end, customer_id, arg_max(coalesce(plan_id, -1), (start_date, coalesce(plan_id, -1))) AS plan_id
FROM month_ends JOIN subscriptions ON start_date <= month_end
GROUP BY month_end, customer_id
