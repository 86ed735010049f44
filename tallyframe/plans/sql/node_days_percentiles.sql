-- node_days_percentiles: reference result in DuckDB SQL over the input tables.
-- Each region's totals in one sorted list; a rank that an earlier metric has taken is not listed again.
WITH lists AS (
  SELECT region_name, list(days ORDER BY days) AS sorted, len(sorted) AS n
  FROM (SELECT region_name, SUM(end_date - start_date) AS days
        FROM customer_nodes JOIN regions USING (region_id)
        WHERE end_date < DATE '9999-12-31' GROUP BY region_name, customer_id, node_id) AS stays
  GROUP BY region_name)
SELECT region_name, 'Median' AS metric, CAST(sorted[(n + 1) // 2] AS BIGINT) AS value FROM lists
UNION ALL
SELECT region_name, '80th Percentile', CAST(sorted[(8 * n + 5) // 10] AS BIGINT) FROM lists WHERE (8 * n + 5) // 10 <> (n + 1) // 2
UNION ALL
SELECT region_name, '95th Percentile', CAST(sorted[(95 * n + 50) // 100] AS BIGINT) FROM lists
WHERE (95 * n + 50) // 100 NOT IN ((n + 1) // 2, (8 * n + 5) // 10)
