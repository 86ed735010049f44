-- first_deposit_day: reference result in DuckDB SQL over the input tables.
WITH d AS (SELECT customer_id, txn_date, txn_amount FROM customer_transactions
           WHERE lower(txn_type) = 'deposit' AND txn_date IS NOT NULL),
f AS (SELECT customer_id, min(txn_date) AS first_date FROM d GROUP BY 1)
SELECT f.customer_id, f.first_date AS first_deposit_date,
       CAST(SUM(d.txn_amount) AS BIGINT) AS first_day_deposit_total,
       CAST(COUNT(*) AS BIGINT) AS first_day_deposits
FROM f JOIN d ON d.customer_id = f.customer_id AND d.txn_date = f.first_date
GROUP BY 1, 2
