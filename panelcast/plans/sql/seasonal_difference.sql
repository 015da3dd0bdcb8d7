-- Target minus the target 52 rows earlier in the series.
WITH h AS (
  SELECT Store, Dept, Date, Weekly_Sales, IsHoliday FROM (
    SELECT Store, Dept, Date,
           CASE WHEN (lower(CAST(Weekly_Sales AS VARCHAR)) = 'nan') THEN NULL ELSE Weekly_Sales END AS Weekly_Sales,
           IsHoliday,
           row_number() OVER (PARTITION BY Store, Dept, Date ORDER BY loaded_at DESC) AS rn
    FROM weekly_sales) r
  WHERE rn = 1 AND Weekly_Sales IS NOT NULL),
d AS (SELECT Store, Dept, Date, Weekly_Sales - lag(Weekly_Sales, 52) OVER (PARTITION BY Store, Dept ORDER BY Date) AS diff_52 FROM h)
SELECT * FROM d WHERE diff_52 IS NOT NULL
