-- retail_contribution_by_band: reference result in DuckDB SQL over the input tables.
-- needs: clean_weekly_sales
WITH g AS (SELECT age_band, demographic, SUM(sales) AS s FROM clean_weekly_sales
           WHERE platform = 'Retail' GROUP BY 1, 2)
SELECT age_band, demographic, CAST(s AS BIGINT) AS total_retail_sales,
       CAST(sign((CAST(s AS HUGEINT) * 10000)) * sign(CAST((SELECT SUM(s) FROM g) AS HUGEINT)) * ((2 * abs((CAST(s AS HUGEINT) * 10000)) + abs(CAST((SELECT SUM(s) FROM g) AS HUGEINT))) // nullif(2 * abs(CAST((SELECT SUM(s) FROM g) AS HUGEINT)), 0)) AS DOUBLE) / 100 AS retail_sales_contribution_pct
FROM g ORDER BY retail_sales_contribution_pct DESC
