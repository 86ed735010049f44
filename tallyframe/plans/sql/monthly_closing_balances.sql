-- monthly_closing_balances: reference result in DuckDB SQL over the input tables.
-- A month's balance is the sum of all that the customer's rows up to its last day add or take.
WITH days AS (SELECT customer_id, txn_date, SUM(coalesce(txn_amount, 0) * if(coalesce(lower(txn_type) = 'deposit', false), 1, -1)) AS change
              FROM customer_transactions WHERE txn_date IS NOT NULL GROUP BY ALL)
SELECT m.customer_id, m.end_of_month, CAST(SUM(d.change) AS BIGINT) AS closing_balance
FROM (SELECT DISTINCT customer_id, last_day(txn_date) AS end_of_month FROM days) AS m
JOIN days AS d ON d.customer_id IS NOT DISTINCT FROM m.customer_id AND d.txn_date <= m.end_of_month
GROUP BY ALL
