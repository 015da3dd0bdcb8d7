-- fit, holdout (last 8 rows) or skipped (68 rows or fewer) per history row.
WITH h AS (
  SELECT Store, Dept, Date, Weekly_Sales, IsHoliday FROM (
    SELECT Store, Dept, Date,
           CASE WHEN (lower(CAST(Weekly_Sales AS VARCHAR)) = 'nan') THEN NULL ELSE Weekly_Sales END AS Weekly_Sales,
           IsHoliday,
           row_number() OVER (PARTITION BY Store, Dept, Date ORDER BY loaded_at DESC) AS rn
    FROM weekly_sales) r
  WHERE rn = 1 AND Weekly_Sales IS NOT NULL),
p AS (SELECT Store, Dept, Date, row_number() OVER (PARTITION BY Store, Dept ORDER BY Date DESC) AS pos,
             count(*) OVER (PARTITION BY Store, Dept) AS n FROM h)
SELECT Store, Dept, Date, CASE WHEN n <= 68 THEN 'skipped' WHEN pos <= 8 THEN 'holdout' ELSE 'fit' END AS part FROM p
