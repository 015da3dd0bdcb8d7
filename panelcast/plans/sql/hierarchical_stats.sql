-- Mean and exact median by series, store, department and overall.
WITH h AS (
  SELECT Store, Dept, Date, Weekly_Sales, IsHoliday FROM (
    SELECT Store, Dept, Date,
           CASE WHEN (lower(CAST(Weekly_Sales AS VARCHAR)) = 'nan') THEN NULL ELSE Weekly_Sales END AS Weekly_Sales,
           IsHoliday,
           row_number() OVER (PARTITION BY Store, Dept, Date ORDER BY loaded_at DESC) AS rn
    FROM weekly_sales) r
  WHERE rn = 1 AND Weekly_Sales IS NOT NULL)
SELECT 'store_dept' AS level, Store, Dept, count(*) AS rows, avg(Weekly_Sales) AS mean, median(Weekly_Sales) AS median FROM h GROUP BY Store, Dept
UNION ALL
SELECT 'store', Store, CAST(NULL AS INTEGER), count(*), avg(Weekly_Sales), median(Weekly_Sales) FROM h GROUP BY Store
UNION ALL
SELECT 'dept', CAST(NULL AS BIGINT), Dept, count(*), avg(Weekly_Sales), median(Weekly_Sales) FROM h GROUP BY Dept
UNION ALL
SELECT 'global', CAST(NULL AS BIGINT), CAST(NULL AS INTEGER), count(*), avg(Weekly_Sales), median(Weekly_Sales) FROM h
