-- balance_percentiles_by_month: reference result in DuckDB SQL over the input tables.
-- needs: monthly_closing_balances
WITH 
ordered AS (SELECT end_of_month, closing_balance AS v,
                   row_number() OVER (PARTITION BY end_of_month ORDER BY closing_balance) AS rn,
                   COUNT(*) OVER (PARTITION BY end_of_month) AS n
            FROM monthly_closing_balances),
sizes AS (SELECT DISTINCT end_of_month, n FROM ordered),
ranks AS (SELECT end_of_month, 'Median' AS metric, (n + 1) // 2 AS rk, 1 AS ord FROM sizes
          UNION ALL SELECT end_of_month, '80th Percentile', (8 * n + 5) // 10, 2 FROM sizes
          UNION ALL SELECT end_of_month, '95th Percentile', (95 * n + 50) // 100, 3 FROM sizes),
firsts AS (SELECT *, row_number() OVER (PARTITION BY end_of_month, rk ORDER BY ord) AS first FROM ranks)
SELECT f.end_of_month, f.metric, CAST(o.v AS BIGINT) AS value
FROM firsts f JOIN ordered o ON o.end_of_month IS NOT DISTINCT FROM f.end_of_month AND o.rn = f.rk
WHERE f.first = 1
