-- yearly_region_sales_growth: reference result in DuckDB SQL over the input tables.
-- needs: clean_weekly_sales
WITH y AS (SELECT region, calendar_year, SUM(sales) AS sales FROM clean_weekly_sales
           WHERE calendar_year IS NOT NULL GROUP BY 1, 2),
p AS (SELECT a.region, a.calendar_year, a.sales,
             (SELECT b.sales FROM y b WHERE b.region = a.region AND b.calendar_year < a.calendar_year
              ORDER BY b.calendar_year DESC LIMIT 1) AS previous_sales
      FROM y a)
SELECT region, calendar_year, CAST(sales AS BIGINT) AS sales, CAST(previous_sales AS BIGINT) AS previous_sales,
       CAST(sign((CAST(sales - previous_sales AS HUGEINT) * 10000)) * sign(CAST(previous_sales AS HUGEINT)) * ((2 * abs((CAST(sales - previous_sales AS HUGEINT) * 10000)) + abs(CAST(previous_sales AS HUGEINT))) // nullif(2 * abs(CAST(previous_sales AS HUGEINT)), 0)) AS DOUBLE) / 100 AS growth_percentage
FROM p
