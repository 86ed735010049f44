-- valid_transactions: reference result in DuckDB SQL over the input tables.
SELECT customer_id, txn_date, lower(txn_type) AS txn_type, txn_amount, recorded_at
FROM (SELECT DISTINCT * FROM customer_transactions) AS t
WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL AND txn_amount IS NOT NULL AND txn_amount >= 0
  AND lower(txn_type) IN ('deposit', 'purchase', 'withdrawal')
