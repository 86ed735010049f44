-- txn_type_totals: reference result in DuckDB SQL over the input tables.
SELECT lower(txn_type) AS txn_type, CAST(SUM(txn_amount) AS BIGINT) AS total_amount,
       CAST(COUNT(*) AS BIGINT) AS transaction_count
FROM customer_transactions GROUP BY 1
