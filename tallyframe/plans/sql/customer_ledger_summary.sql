-- customer_ledger_summary: reference result in DuckDB SQL over the input tables.
WITH s AS (
  SELECT customer_id, COUNT(*) AS transactions, min(txn_date) AS first_txn_date, max(txn_date) AS last_txn_date,
         COUNT(DISTINCT date_trunc('month', txn_date)) AS active_months,
         coalesce(SUM(txn_amount) FILTER (WHERE lower(txn_type) = 'deposit'), 0) AS total_deposits,
         coalesce(SUM(txn_amount) FILTER (WHERE lower(txn_type) IS DISTINCT FROM 'deposit'), 0) AS total_debits
  FROM customer_transactions GROUP BY customer_id)
SELECT customer_id, CAST(transactions AS BIGINT) AS transactions, first_txn_date, last_txn_date,
       CAST(active_months AS BIGINT) AS active_months, CAST(total_deposits AS BIGINT) AS total_deposits,
       CAST(total_debits AS BIGINT) AS total_debits, CAST(total_deposits - total_debits AS BIGINT) AS final_balance
FROM s
