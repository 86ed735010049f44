-- avg_deposits: reference result in DuckDB SQL over the input tables.
WITH per_customer AS (
  SELECT customer_id, SUM(txn_amount) AS s, COUNT(txn_amount) AS na, COUNT(*) AS n
  FROM customer_transactions WHERE lower(txn_type) = 'deposit' GROUP BY 1),
means AS (
  SELECT CASE WHEN na > 0 THEN sign(s) * ((2 * abs(CAST(s AS HUGEINT)) * 10000 + na) // (2 * na)) END AS mean4, n
  FROM per_customer)
SELECT CAST(sign((CAST(SUM(mean4) AS HUGEINT) * 100)) * sign(CAST(COUNT(mean4) * 10000 AS HUGEINT)) * ((2 * abs((CAST(SUM(mean4) AS HUGEINT) * 100)) + abs(CAST(COUNT(mean4) * 10000 AS HUGEINT))) // nullif(2 * abs(CAST(COUNT(mean4) * 10000 AS HUGEINT)), 0)) AS DOUBLE) / 100 AS avg_deposit_amount,
       CAST(sign(CAST(SUM(n) AS HUGEINT)) * sign(CAST(COUNT(n) AS HUGEINT)) * ((2 * abs(CAST(SUM(n) AS HUGEINT)) + abs(CAST(COUNT(n) AS HUGEINT))) // nullif(2 * abs(CAST(COUNT(n) AS HUGEINT)), 0)) AS DOUBLE) / 1 AS avg_transactions
FROM means
