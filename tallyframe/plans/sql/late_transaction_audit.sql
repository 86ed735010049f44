-- late_transaction_audit: reference result in DuckDB SQL over the input tables.
WITH t AS (SELECT txn_date, txn_amount, CAST(timezone('UTC', recorded_at) AS DATE) AS recorded_day,
                  CAST(date_trunc('month', txn_date) AS DATE) AS month_start
           FROM customer_transactions WHERE txn_date IS NOT NULL)
SELECT strftime(month_start, '%Y-%m-01') AS month, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE recorded_day >= month_start + INTERVAL 1 MONTH) AS BIGINT) AS late_rows,
       CAST(coalesce(SUM(txn_amount) FILTER (WHERE recorded_day >= month_start + INTERVAL 1 MONTH), 0) AS BIGINT)
         AS late_amount,
       CAST(max(date_diff('day', txn_date, recorded_day)) AS INTEGER) AS max_delay_days
FROM t GROUP BY month_start
