-- node_reallocation_counts: reference result in DuckDB SQL over the input tables.
WITH stays AS (SELECT DISTINCT customer_id, region_id, node_id, start_date FROM customer_nodes),
prev AS (SELECT *, lag(region_id) OVER w AS prev_region, lag(node_id) OVER w AS prev_node
         FROM stays WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, region_id, node_id))
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS stays,
       CAST(COUNT(*) FILTER (WHERE prev_region IS NOT NULL
                             AND (prev_region <> region_id OR prev_node <> node_id)) AS BIGINT) AS reallocations,
       min(start_date) AS first_start
FROM prev GROUP BY customer_id
