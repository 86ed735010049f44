-- unique_nodes: reference result in DuckDB SQL over the input tables.
SELECT CAST(COUNT(DISTINCT node_id) AS BIGINT) AS unique_nodes FROM customer_nodes
