-- customers_per_region: reference result in DuckDB SQL over the input tables.
SELECT r.region_name, CAST(COUNT(DISTINCT n.customer_id) AS BIGINT) AS unique_customers
FROM customer_nodes n JOIN regions r ON n.region_id = r.region_id GROUP BY r.region_name
