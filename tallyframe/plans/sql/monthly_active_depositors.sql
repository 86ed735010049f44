-- monthly_active_depositors: reference result in DuckDB SQL over the input tables.
WITH per AS (
  SELECT strftime(txn_date, '%Y-%m-01') AS month, customer_id,
         COUNT(*) FILTER (WHERE lower(txn_type) = 'deposit') AS deposits,
         COUNT(*) FILTER (WHERE txn_type IS NOT NULL AND NOT (lower(txn_type) = 'deposit')) AS others
  FROM customer_transactions GROUP BY 1, 2)
SELECT month, CAST(COUNT(*) AS BIGINT) AS customers FROM per
WHERE deposits > 1 AND others = 1 GROUP BY month
