-- region_month_end_balances: reference result in DuckDB SQL over the input tables.
-- needs: monthly_closing_balances
WITH covering AS (
  SELECT m.customer_id, m.end_of_month, n.region_id,
         row_number() OVER (PARTITION BY m.customer_id, m.end_of_month
                            ORDER BY n.start_date DESC, n.region_id ASC) AS rn
  FROM monthly_closing_balances m
  JOIN customer_nodes n ON n.customer_id = m.customer_id AND n.start_date <= m.end_of_month
   AND m.end_of_month <= coalesce(n.end_date, DATE '9999-12-31')),
placed AS (SELECT m.*, c.region_id FROM monthly_closing_balances m
           LEFT JOIN covering c ON c.customer_id = m.customer_id AND c.end_of_month = m.end_of_month AND c.rn = 1)
SELECT p.end_of_month, r.region_name, CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(SUM(p.closing_balance) AS BIGINT) AS total_balance
FROM placed p LEFT JOIN regions r ON p.region_id = r.region_id
GROUP BY 1, 2
