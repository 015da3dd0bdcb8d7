-- Next 39 Fridays of every series from its own last date.
WITH h AS (
  SELECT Store, Dept, Date, Weekly_Sales, IsHoliday FROM (
    SELECT Store, Dept, Date,
           CASE WHEN (lower(CAST(Weekly_Sales AS VARCHAR)) = 'nan') THEN NULL ELSE Weekly_Sales END AS Weekly_Sales,
           IsHoliday,
           row_number() OVER (PARTITION BY Store, Dept, Date ORDER BY loaded_at DESC) AS rn
    FROM weekly_sales) r
  WHERE rn = 1 AND Weekly_Sales IS NOT NULL),
l AS (SELECT Store, Dept, max(Date) AS last_date FROM h GROUP BY Store, Dept),
f AS (SELECT Store, Dept, last_date + INTERVAL 7 DAY + CAST((12 - isodow(last_date + INTERVAL 7 DAY)) % 7 AS INTEGER) * INTERVAL 1 DAY AS first FROM l)
SELECT Store, Dept, CAST(s AS INTEGER) AS step, CAST(first + (s - 1) * 7 * INTERVAL 1 DAY AS DATE) AS Date
FROM f, range(1, 40) t(s)
