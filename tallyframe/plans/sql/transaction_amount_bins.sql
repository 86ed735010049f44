-- transaction_amount_bins: reference result in DuckDB SQL over the input tables.
SELECT lower(txn_type) AS txn_type,
       CASE WHEN txn_amount <= 100 THEN '0-100'
            WHEN txn_amount <= 2000 THEN CAST(((txn_amount + 99) // 100 - 1) * 100 + 1 AS VARCHAR) || '-'
                                         || CAST(((txn_amount + 99) // 100) * 100 AS VARCHAR)
       END AS bin,
       CAST(COUNT(*) AS BIGINT) AS transactions
FROM customer_transactions WHERE txn_amount IS NOT NULL GROUP BY 1, 2
