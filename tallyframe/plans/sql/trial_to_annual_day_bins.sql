-- trial_to_annual_day_bins: reference result in DuckDB SQL over the input tables.
WITH 
pairs AS (SELECT date_diff('day', t.start_date, a.start_date) AS gap
          FROM subscriptions t JOIN subscriptions a ON t.customer_id = a.customer_id
          WHERE t.plan_id = 0 AND a.plan_id = 3)
SELECT CASE WHEN gap IS NULL OR gap > 360 THEN NULL
            WHEN gap <= 30 THEN '0-30'
            ELSE CAST(((gap + 29) // 30 - 1) * 30 + 1 AS VARCHAR) || '-' || CAST(((gap + 29) // 30) * 30 AS VARCHAR)
       END AS bin,
       CAST(COUNT(*) AS BIGINT) AS customer_count
FROM pairs GROUP BY 1
