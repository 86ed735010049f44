-- overdrawn_customers_by_month: reference result in DuckDB SQL over the input tables.
-- needs: monthly_closing_balances
SELECT end_of_month,
       CAST(COUNT(*) FILTER (WHERE closing_balance < 0) AS BIGINT) AS overdrawn_customers,
       CAST(coalesce(SUM(closing_balance) FILTER (WHERE closing_balance < 0), 0) AS BIGINT) AS total_overdraft,
       CAST(COUNT(*) AS BIGINT) AS active_customers
FROM monthly_closing_balances GROUP BY end_of_month
