-- balance_growth_share: reference result in DuckDB SQL over the input tables.
-- needs: monthly_closing_balances
WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY end_of_month) AS k
                  FROM monthly_closing_balances),
pairs AS (SELECT c.closing_balance AS cur, p.closing_balance AS prev
          FROM numbered c JOIN numbered p ON p.customer_id = c.customer_id AND p.k = c.k - 1
          WHERE p.closing_balance <> 0),
flags AS (SELECT COUNT(*) FILTER (WHERE cur > prev AND (cur - prev) * 100 * sign(prev) > 5 * abs(prev)) AS up,
                 COUNT(*) AS n FROM pairs)
SELECT CAST(sign((CAST(up AS HUGEINT) * 10000)) * sign(CAST(n AS HUGEINT)) * ((2 * abs((CAST(up AS HUGEINT) * 10000)) + abs(CAST(n AS HUGEINT))) // nullif(2 * abs(CAST(n AS HUGEINT)), 0)) AS DOUBLE) / 10000 AS percentage_of_customers_increasing_balance FROM flags
