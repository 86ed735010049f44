-- node_transfer_matrix: reference result in DuckDB SQL over the input tables.
WITH stays AS (SELECT DISTINCT customer_id, region_id, node_id, start_date FROM customer_nodes),
moves AS (SELECT customer_id, region_id, node_id,
                 lead(region_id) OVER w AS to_region, lead(node_id) OVER w AS to_node
          FROM stays WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, region_id, node_id))
SELECT region_id AS from_region_id, node_id AS from_node_id, to_region AS to_region_id, to_node AS to_node_id,
       CAST(COUNT(*) AS BIGINT) AS moves, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers
FROM moves WHERE to_region IS NOT NULL AND (to_region <> region_id OR to_node <> node_id)
GROUP BY 1, 2, 3, 4
