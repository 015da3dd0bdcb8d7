-- Mean per-series WMAE of the 52-rows-back forecast over series with more than 68 rows.
WITH h AS (
  SELECT Store, Dept, Date, Weekly_Sales, IsHoliday FROM (
    SELECT Store, Dept, Date,
           CASE WHEN (lower(CAST(Weekly_Sales AS VARCHAR)) = 'nan') THEN NULL ELSE Weekly_Sales END AS Weekly_Sales,
           IsHoliday,
           row_number() OVER (PARTITION BY Store, Dept, Date ORDER BY loaded_at DESC) AS rn
    FROM weekly_sales) r
  WHERE rn = 1 AND Weekly_Sales IS NOT NULL),
p AS (SELECT *, row_number() OVER (PARTITION BY Store, Dept ORDER BY Date DESC) AS pos,
             count(*) OVER (PARTITION BY Store, Dept) AS n,
             lag(Weekly_Sales, 52) OVER (PARTITION BY Store, Dept ORDER BY Date) AS lag52 FROM h),
s AS (SELECT Store, Dept, max(n) AS n,
             sum(CASE WHEN IsHoliday THEN 5.0 ELSE 1.0 END * abs(Weekly_Sales - greatest(lag52, 0.0)))
               / sum(CASE WHEN IsHoliday THEN 5.0 ELSE 1.0 END) AS w
      FROM p WHERE pos <= 8 GROUP BY Store, Dept)
SELECT 'seasonal_naive' AS method, count(*) FILTER (WHERE n > 68) AS series_ok,
       count(*) FILTER (WHERE n <= 68) AS series_skipped, CAST(0 AS BIGINT) AS series_failed,
       avg(CASE WHEN n > 68 THEN w END) AS mean_wmae
FROM s
