-- overlapping_node_stays: reference result in DuckDB SQL over the input tables.
WITH rows AS (SELECT DISTINCT customer_id, region_id, node_id, start_date, end_date FROM customer_nodes),
stays AS (SELECT customer_id, start_date, coalesce(end_date, DATE '9999-12-31') AS end_date,
                 row_number() OVER () AS id
          FROM rows WHERE coalesce(end_date, DATE '9999-12-31') >= start_date)
SELECT a.customer_id, CAST(COUNT(*) AS BIGINT) AS overlapping_pairs
FROM stays a JOIN stays b
  ON a.customer_id = b.customer_id AND a.id < b.id
 AND a.start_date <= b.end_date AND b.start_date <= a.end_date
GROUP BY a.customer_id
