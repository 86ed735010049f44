-- clean_weekly_sales: reference result in DuckDB SQL over the input tables.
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
SELECT d AS week_date, CAST(strftime(d, '%U') AS INTEGER) AS week_number,
       CAST(month(d) AS INTEGER) AS month_number, CAST(year(d) AS INTEGER) AS calendar_year, segment,
       CASE right(segment, 1) WHEN '1' THEN 'Young Adults' WHEN '2' THEN 'Middle Aged'
            WHEN '3' THEN 'Retirees' WHEN '4' THEN 'Retirees' ELSE 'unknown' END AS age_band,
       CASE upper(left(segment, 1)) WHEN 'C' THEN 'Couples' WHEN 'F' THEN 'Families' ELSE 'unknown' END AS demographic,
       CAST(sign((CAST(sales AS HUGEINT) * 100)) * sign(CAST(transactions AS HUGEINT)) * ((2 * abs((CAST(sales AS HUGEINT) * 100)) + abs(CAST(transactions AS HUGEINT))) // nullif(2 * abs(CAST(transactions AS HUGEINT)), 0)) AS DOUBLE) / 100 AS avg_transaction,
       region, platform, customer_type, sales, transactions
FROM dated
