-- daily_type_totals: reference result in DuckDB SQL over the input tables.
SELECT txn_date AS day, lower(txn_type) AS txn_type, CAST(SUM(txn_amount) AS BIGINT) AS total_amount,
       CAST(COUNT(*) AS BIGINT) AS transaction_count
FROM customer_transactions
WHERE txn_date IS NOT NULL AND CAST(timezone('UTC', recorded_at) AS DATE) < txn_date + INTERVAL 8 DAY
GROUP BY 1, 2
