-- week_day_names: reference result in DuckDB SQL over the input tables.
-- needs: clean_weekly_sales
SELECT DISTINCT dayname(week_date) AS week_date_day FROM clean_weekly_sales
