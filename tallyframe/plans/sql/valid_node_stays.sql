-- valid_node_stays: reference result in DuckDB SQL over the input tables.
SELECT DISTINCT n.customer_id, n.region_id, r.region_name, n.node_id, n.start_date, n.end_date,
       n.end_date = DATE '9999-12-31' AS is_open
FROM customer_nodes n JOIN regions r ON n.region_id = r.region_id
WHERE n.end_date IS NOT NULL AND n.end_date >= n.start_date
