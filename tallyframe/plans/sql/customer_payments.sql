-- customer_payments: reference result in DuckDB SQL over the input tables.
-- needs: plan_intervals
-- Tries every month of twenty years after a start and keeps the days on which a payment is due.
WITH due AS (
  SELECT i.customer_id, CAST(i.start_date + to_months(CAST(month AS INTEGER)) AS DATE) AS payment_date, i.plan_id, p.plan_name, p.price AS amount
  FROM plan_intervals AS i
  JOIN plans AS p ON p.plan_id = i.plan_id AND p.price > 0
  JOIN range(240) AS months(month) ON month % if(i.plan_id = 3, 12, 1) = 0
  WHERE CAST(i.start_date + to_months(CAST(month AS INTEGER)) AS DATE) < coalesce(i.end_date, (SELECT max(start_date) + 1 FROM subscriptions)))
SELECT customer_id, payment_date,
       CAST((SELECT count(*) FROM due AS earlier WHERE earlier.customer_id = due.customer_id AND earlier.payment_date <= due.payment_date) AS INTEGER) AS payment_number,
       plan_id, plan_name, amount
FROM due
