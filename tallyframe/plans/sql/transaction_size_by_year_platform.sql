-- transaction_size_by_year_platform: reference result in DuckDB SQL over the input tables.
-- needs: clean_weekly_sales
SELECT calendar_year, platform, CAST(sign(CAST(SUM(sales) AS HUGEINT)) * sign(CAST(SUM(transactions) AS HUGEINT)) * ((2 * abs(CAST(SUM(sales) AS HUGEINT)) + abs(CAST(SUM(transactions) AS HUGEINT))) // nullif(2 * abs(CAST(SUM(transactions) AS HUGEINT)), 0)) AS DOUBLE) / 1 AS transaction_size
FROM clean_weekly_sales GROUP BY calendar_year, platform ORDER BY calendar_year NULLS FIRST
