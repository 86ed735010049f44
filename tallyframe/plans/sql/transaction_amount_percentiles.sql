-- transaction_amount_percentiles: reference result in DuckDB SQL over the input tables.
WITH typed AS (SELECT lower(txn_type) AS txn_type, txn_amount FROM customer_transactions
               WHERE txn_amount IS NOT NULL),

ordered AS (SELECT txn_type, txn_amount AS v,
                   row_number() OVER (PARTITION BY txn_type ORDER BY txn_amount) AS rn,
                   COUNT(*) OVER (PARTITION BY txn_type) AS n
            FROM typed),
sizes AS (SELECT DISTINCT txn_type, n FROM ordered),
ranks AS (SELECT txn_type, 'Median' AS metric, (n + 1) // 2 AS rk, 1 AS ord FROM sizes
          UNION ALL SELECT txn_type, '80th Percentile', (8 * n + 5) // 10, 2 FROM sizes
          UNION ALL SELECT txn_type, '95th Percentile', (95 * n + 50) // 100, 3 FROM sizes),
firsts AS (SELECT *, row_number() OVER (PARTITION BY txn_type, rk ORDER BY ord) AS first FROM ranks)
SELECT f.txn_type, f.metric, CAST(o.v AS BIGINT) AS value
FROM firsts f JOIN ordered o ON o.txn_type IS NOT DISTINCT FROM f.txn_type AND o.rn = f.rk
WHERE f.first = 1
