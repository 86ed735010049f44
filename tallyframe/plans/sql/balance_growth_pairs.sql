-- balance_growth_pairs: reference result in DuckDB SQL over the input tables.
-- needs: monthly_closing_balances
WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY end_of_month) AS k
                  FROM monthly_closing_balances)
SELECT c.customer_id, c.end_of_month, p.end_of_month AS previous_end_of_month,
       p.closing_balance AS previous_balance, c.closing_balance,
       CASE WHEN p.closing_balance <> 0 THEN c.closing_balance / p.closing_balance - 1 END AS growth,
       coalesce(p.closing_balance <> 0 AND c.closing_balance > p.closing_balance
                AND (c.closing_balance - p.closing_balance) * 100 * sign(p.closing_balance)
                    > 5 * abs(p.closing_balance), false) AS increased
FROM numbered c JOIN numbered p ON p.customer_id = c.customer_id AND p.k = c.k - 1
