-- History of the three smallest stores for department 92 and every code below 20.
WITH h AS (
  SELECT Store, Dept, Date, Weekly_Sales, IsHoliday FROM (
    SELECT Store, Dept, Date,
           CASE WHEN (lower(CAST(Weekly_Sales AS VARCHAR)) = 'nan') THEN NULL ELSE Weekly_Sales END AS Weekly_Sales,
           IsHoliday,
           row_number() OVER (PARTITION BY Store, Dept, Date ORDER BY loaded_at DESC) AS rn
    FROM weekly_sales) r
  WHERE rn = 1 AND Weekly_Sales IS NOT NULL),
s3 AS (SELECT DISTINCT Store FROM h ORDER BY Store LIMIT 3)
SELECT * FROM h WHERE Store IN (SELECT Store FROM s3) AND (Dept = 92 OR Dept < 20)
