-- monthly_balances_filled: reference result in DuckDB SQL over the input tables.
WITH t AS (SELECT customer_id, txn_date, CASE WHEN lower(txn_type) = 'deposit' THEN coalesce(txn_amount, 0) ELSE -coalesce(txn_amount, 0) END AS amt FROM customer_transactions WHERE txn_date IS NOT NULL),
b AS (SELECT min(txn_date) AS lo, max(txn_date) AS hi FROM t),
months AS (
  SELECT last_day(CAST(m AS DATE)) AS month_end
  FROM (SELECT unnest(generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP),
                                      CAST(date_trunc('month', hi) AS TIMESTAMP),
                                      INTERVAL 1 MONTH)) AS m FROM b)),
firsts AS (SELECT customer_id, last_day(min(txn_date)) AS first_month FROM t GROUP BY 1),
grid AS (SELECT f.customer_id, m.month_end FROM firsts f JOIN months m ON m.month_end >= f.first_month)
SELECT g.customer_id, g.month_end AS end_of_month, CAST(SUM(t.amt) AS BIGINT) AS closing_balance,
       bool_or(last_day(t.txn_date) = g.month_end) AS active
FROM grid g JOIN t ON t.customer_id = g.customer_id AND t.txn_date <= g.month_end
GROUP BY 1, 2
