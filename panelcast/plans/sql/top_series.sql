-- The five series with the largest total sales; ties by keys.
WITH h AS (
  SELECT Store, Dept, Date, Weekly_Sales, IsHoliday FROM (
    SELECT Store, Dept, Date,
           CASE WHEN (lower(CAST(Weekly_Sales AS VARCHAR)) = 'nan') THEN NULL ELSE Weekly_Sales END AS Weekly_Sales,
           IsHoliday,
           row_number() OVER (PARTITION BY Store, Dept, Date ORDER BY loaded_at DESC) AS rn
    FROM weekly_sales) r
  WHERE rn = 1 AND Weekly_Sales IS NOT NULL),
t AS (SELECT Store, Dept, sum(Weekly_Sales) AS total_sales FROM h GROUP BY Store, Dept)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, Store, Dept) AS INTEGER) AS rank, Store, Dept, total_sales
FROM t ORDER BY total_sales DESC, Store, Dept LIMIT 5
