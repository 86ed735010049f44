-- avg_days_in_node: reference result in DuckDB SQL over the input tables.
WITH totals AS (SELECT customer_id, node_id, SUM(date_diff('day', start_date, end_date)) AS total
                FROM customer_nodes WHERE end_date IS NOT NULL AND end_date <> DATE '9999-12-31' GROUP BY 1, 2)
SELECT CAST(sign(CAST(SUM(total) AS HUGEINT)) * sign(CAST(COUNT(total) AS HUGEINT)) * ((2 * abs(CAST(SUM(total) AS HUGEINT)) + abs(CAST(COUNT(total) AS HUGEINT))) // nullif(2 * abs(CAST(COUNT(total) AS HUGEINT)), 0)) AS DOUBLE) / 1 AS average_days_in_node FROM totals
