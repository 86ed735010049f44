-- monthly_average_balances: reference result in DuckDB SQL over the input tables.
-- needs: daily_closing_balances
-- Lists every day from the first of a customer's first month and looks up the balance on it.
WITH days AS (
  SELECT customer_id, CAST(unnest(generate_series(date_trunc('month', min(txn_date)), (SELECT last_day(max(txn_date)) FROM customer_transactions), INTERVAL 1 DAY)) AS DATE) AS day
  FROM daily_closing_balances GROUP BY customer_id),
balances AS (
  SELECT d.customer_id, d.day, CAST(coalesce(b.closing_balance, 0) AS HUGEINT) AS balance
  FROM days AS d ASOF LEFT JOIN daily_closing_balances AS b ON d.customer_id = b.customer_id AND d.day >= b.txn_date)
SELECT customer_id, last_day(day) AS end_of_month,
       CAST(sign(sum(balance)) * ((200 * abs(sum(balance)) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 AS average_balance,
       CAST(min(balance) AS BIGINT) AS lowest_balance, CAST(max(balance) AS BIGINT) AS highest_balance
FROM balances GROUP BY customer_id, last_day(day)
