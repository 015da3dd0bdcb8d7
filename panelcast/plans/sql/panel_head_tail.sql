-- First and last five history rows in series-then-date order.
WITH h AS (
  SELECT Store, Dept, Date, Weekly_Sales, IsHoliday FROM (
    SELECT Store, Dept, Date,
           CASE WHEN (lower(CAST(Weekly_Sales AS VARCHAR)) = 'nan') THEN NULL ELSE Weekly_Sales END AS Weekly_Sales,
           IsHoliday,
           row_number() OVER (PARTITION BY Store, Dept, Date ORDER BY loaded_at DESC) AS rn
    FROM weekly_sales) r
  WHERE rn = 1 AND Weekly_Sales IS NOT NULL),
o AS (SELECT *, row_number() OVER (ORDER BY Store, Dept, Date) AS a,
                row_number() OVER (ORDER BY Store DESC, Dept DESC, Date DESC) AS b FROM h)
SELECT 'head' AS "end", CAST(a AS INTEGER) AS position, Store, Dept, Date, Weekly_Sales, IsHoliday FROM o WHERE a <= 5
UNION ALL
SELECT 'tail', CAST(b AS INTEGER), Store, Dept, Date, Weekly_Sales, IsHoliday FROM o WHERE b <= 5
