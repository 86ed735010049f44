-- sales_by_region_month: reference result in DuckDB SQL over the input tables.
-- needs: clean_weekly_sales
SELECT region, month_number, CAST(SUM(sales) AS BIGINT) AS total_sales_amount
FROM clean_weekly_sales GROUP BY region, month_number ORDER BY region, month_number NULLS FIRST
