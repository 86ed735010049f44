-- age_band_share_by_region_year: reference result in DuckDB SQL over the input tables.
-- needs: clean_weekly_sales
WITH g AS (SELECT region, calendar_year, age_band, SUM(sales) AS s FROM clean_weekly_sales GROUP BY 1, 2, 3)
SELECT region, calendar_year, age_band, CAST(s AS BIGINT) AS sales,
       CAST(sign((CAST(s AS HUGEINT) * 10000)) * sign(CAST(SUM(s) OVER (PARTITION BY region, calendar_year) AS HUGEINT)) * ((2 * abs((CAST(s AS HUGEINT) * 10000)) + abs(CAST(SUM(s) OVER (PARTITION BY region, calendar_year) AS HUGEINT))) // nullif(2 * abs(CAST(SUM(s) OVER (PARTITION BY region, calendar_year) AS HUGEINT)), 0)) AS DOUBLE) / 100 AS sales_percentage
FROM g
