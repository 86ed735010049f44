-- sales_change_impact: reference result in DuckDB SQL over the input tables.
-- needs: clean_weekly_sales
-- Repeats every row for the total and for each dimension.
WITH long AS (
  SELECT calendar_year, week_number < 24 AS before, sales,
         unnest([{'dimension': 'total', 'value': 'all'}, {'dimension': 'region', 'value': region}, {'dimension': 'platform', 'value': platform},
                 {'dimension': 'age_band', 'value': age_band}, {'dimension': 'demographic', 'value': demographic},
                 {'dimension': 'customer_type', 'value': customer_type}], recursive := true)
  FROM clean_weekly_sales WHERE week_number BETWEEN 12 AND 35),
sums AS (
  SELECT calendar_year, dimension, value, CAST(coalesce(sum(sales) FILTER (before), 0) AS BIGINT) AS sales_before,
         CAST(coalesce(sum(sales) FILTER (NOT before), 0) AS BIGINT) AS sales_after
  FROM long GROUP BY ALL)
SELECT *, sales_after - sales_before AS sales_change,
       CAST(sign(sales_after - sales_before) * ((20000 * abs(CAST(sales_after - sales_before AS HUGEINT)) + sales_before) // nullif(2 * sales_before, 0)) AS DOUBLE) / 100 AS change_percentage
FROM sums
