-- daily_closing_balances: reference result in DuckDB SQL over the input tables.
SELECT customer_id, txn_date,
       CAST(SUM(net) OVER (PARTITION BY customer_id ORDER BY txn_date ROWS UNBOUNDED PRECEDING) AS BIGINT)
         AS closing_balance
FROM (SELECT customer_id, txn_date, SUM(CASE WHEN lower(txn_type) = 'deposit' THEN coalesce(txn_amount, 0) ELSE -coalesce(txn_amount, 0) END) AS net
      FROM customer_transactions WHERE txn_date IS NOT NULL GROUP BY 1, 2) AS daily
