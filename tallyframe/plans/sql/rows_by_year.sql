-- rows_by_year: reference result in DuckDB SQL over the input tables.
-- needs: clean_weekly_sales
SELECT calendar_year, CAST(COUNT(transactions) AS BIGINT) AS transcations_count
FROM clean_weekly_sales GROUP BY calendar_year ORDER BY calendar_year NULLS FIRST
