-- demographic_yearly_share: reference result in DuckDB SQL over the input tables.
-- needs: clean_weekly_sales
SELECT calendar_year, CAST(sign((CAST(two AS HUGEINT) * 10000)) * sign(CAST(total AS HUGEINT)) * ((2 * abs((CAST(two AS HUGEINT) * 10000)) + abs(CAST(total AS HUGEINT))) // nullif(2 * abs(CAST(total AS HUGEINT)), 0)) AS DOUBLE) / 100 AS couples_percentage,
       CAST(sign((CAST(more AS HUGEINT) * 10000)) * sign(CAST(total AS HUGEINT)) * ((2 * abs((CAST(more AS HUGEINT) * 10000)) + abs(CAST(total AS HUGEINT))) // nullif(2 * abs(CAST(total AS HUGEINT)), 0)) AS DOUBLE) / 100 AS Families_percentage,
       CAST(sign((CAST(rest AS HUGEINT) * 10000)) * sign(CAST(total AS HUGEINT)) * ((2 * abs((CAST(rest AS HUGEINT) * 10000)) + abs(CAST(total AS HUGEINT))) // nullif(2 * abs(CAST(total AS HUGEINT)), 0)) AS DOUBLE) / 100 AS unknown_percentage
FROM (SELECT calendar_year, SUM(sales) AS total, SUM(sales) FILTER (demographic = 'Couples') AS two,
             SUM(sales) FILTER (demographic = 'Families') AS more, SUM(sales) FILTER (demographic = 'unknown') AS rest
      FROM clean_weekly_sales GROUP BY ALL) AS sums
