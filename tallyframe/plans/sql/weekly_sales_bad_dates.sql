-- weekly_sales_bad_dates: reference result in DuckDB SQL over the input tables.
WITH 
parsed AS (
  SELECT *, regexp_matches(week_date, '^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2}|[0-9]{4})$') AS ok,
         string_split(week_date, '/') AS parts
  FROM weekly_sales),
dated AS (
  SELECT *, CASE WHEN ok THEN CAST(try_strptime(
              CASE WHEN length(parts[3]) = 2
                   THEN CASE WHEN TRY_CAST(parts[3] AS INTEGER) >= 70 THEN '19' ELSE '20' END || parts[3]
                   ELSE parts[3] END
              || '-' || lpad(parts[2], 2, '0') || '-' || lpad(parts[1], 2, '0'), '%Y-%m-%d') AS DATE) END AS d
  FROM parsed)
SELECT week_date,
       CASE WHEN week_date IS NULL THEN 'missing' WHEN d IS NULL THEN 'unparseable' ELSE 'not monday' END AS reason,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM dated WHERE week_date IS NULL OR d IS NULL OR isodow(d) <> 1
GROUP BY 1, 2
