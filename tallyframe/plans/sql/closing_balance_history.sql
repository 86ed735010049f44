-- closing_balance_history: reference result in DuckDB SQL over the input tables.
-- Works out every month-end balance again for each day on which a row of the customer was recorded.
WITH sums AS (
  SELECT customer_id, last_day(txn_date) AS month, CAST(recorded_at AS DATE) AS recorded,
         sum(coalesce(txn_amount, 0) * if(coalesce(lower(txn_type) = 'deposit', false), 1, -1)) AS change
  FROM customer_transactions WHERE txn_date IS NOT NULL GROUP BY ALL),
known AS (
  SELECT m.customer_id, m.month AS end_of_month, d.recorded AS known_from, CAST(sum(s.change) AS BIGINT) AS closing_balance
  FROM (SELECT customer_id, month, min(recorded) AS since FROM sums GROUP BY ALL) AS m
  JOIN (SELECT DISTINCT customer_id, recorded FROM sums) AS d ON d.customer_id = m.customer_id AND d.recorded >= m.since
  JOIN sums AS s ON s.customer_id = m.customer_id AND s.month <= m.month AND s.recorded <= d.recorded
  GROUP BY ALL),
versions AS (
  SELECT * FROM known
  QUALIFY closing_balance IS DISTINCT FROM lag(closing_balance) OVER (PARTITION BY customer_id, end_of_month ORDER BY known_from))
SELECT customer_id, end_of_month, known_from,
       lead(known_from) OVER (PARTITION BY customer_id, end_of_month ORDER BY known_from) AS known_to, closing_balance
FROM versions
