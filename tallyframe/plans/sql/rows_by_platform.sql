-- rows_by_platform: reference result in DuckDB SQL over the input tables.
-- needs: clean_weekly_sales
SELECT platform, CAST(COUNT(*) AS BIGINT) AS transactions_count_for_platform
FROM clean_weekly_sales GROUP BY platform
