-- activity_spells: reference result in DuckDB SQL over the input tables.
-- A spell starts on a day without a transaction in the 30 days before; every row belongs to the latest start.
WITH days AS (SELECT DISTINCT customer_id, txn_date FROM customer_transactions WHERE txn_date IS NOT NULL),
starts AS (
  SELECT * FROM days AS d
  WHERE NOT EXISTS (SELECT 1 FROM days AS e WHERE e.customer_id = d.customer_id AND e.txn_date BETWEEN d.txn_date - 30 AND d.txn_date - 1))
SELECT t.customer_id, s.txn_date AS spell_start, max(t.txn_date) AS spell_end, count(*) AS transactions,
       CAST(sum(coalesce(t.txn_amount, 0) * if(coalesce(lower(t.txn_type) = 'deposit', false), 1, -1)) AS BIGINT) AS balance_change
FROM customer_transactions AS t ASOF JOIN starts AS s ON s.customer_id = t.customer_id AND t.txn_date >= s.txn_date
GROUP BY t.customer_id, s.txn_date
