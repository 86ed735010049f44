-- platform_monthly_share: reference result in DuckDB SQL over the input tables.
-- needs: clean_weekly_sales
SELECT calendar_year, month_number, CAST(sign((CAST(in_store AS HUGEINT) * 10000)) * sign(CAST(total AS HUGEINT)) * ((2 * abs((CAST(in_store AS HUGEINT) * 10000)) + abs(CAST(total AS HUGEINT))) // nullif(2 * abs(CAST(total AS HUGEINT)), 0)) AS DOUBLE) / 100 AS retail_sales_percentage,
       CAST(sign((CAST(online AS HUGEINT) * 10000)) * sign(CAST(total AS HUGEINT)) * ((2 * abs((CAST(online AS HUGEINT) * 10000)) + abs(CAST(total AS HUGEINT))) // nullif(2 * abs(CAST(total AS HUGEINT)), 0)) AS DOUBLE) / 100 AS shopify_sales_percentage
FROM (SELECT calendar_year, month_number, SUM(sales) AS total,
             SUM(sales) FILTER (platform = 'Retail') AS in_store, SUM(sales) FILTER (platform = 'Shopify') AS online
      FROM clean_weekly_sales GROUP BY ALL) AS sums
