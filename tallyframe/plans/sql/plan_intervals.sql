-- plan_intervals: reference result in DuckDB SQL over the input tables.
WITH 
events AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions
           WHERE plan_id IS NOT NULL AND start_date IS NOT NULL)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS seq, plan_id, start_date,
       lead(start_date) OVER w AS end_date
FROM events
WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id)
