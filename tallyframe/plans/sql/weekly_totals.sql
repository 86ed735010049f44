-- weekly_totals: reference result in DuckDB SQL over the input tables.
-- needs: clean_weekly_sales
SELECT week_date, CAST(SUM(sales) AS BIGINT) AS sales, CAST(SUM(transactions) AS BIGINT) AS transactions,
       CAST(COUNT(*) AS BIGINT) AS slices, CAST(COUNT(DISTINCT region) AS BIGINT) AS regions
FROM clean_weekly_sales WHERE week_date IS NOT NULL GROUP BY week_date
