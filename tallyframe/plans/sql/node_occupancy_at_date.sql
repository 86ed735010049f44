-- node_occupancy_at_date: reference result in DuckDB SQL over the input tables.
SELECT region_id, node_id, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers
FROM customer_nodes
WHERE start_date <= DATE '2020-06-30' AND end_date >= DATE '2020-06-30'
GROUP BY 1, 2
