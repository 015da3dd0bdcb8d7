-- Retail holiday-window flags by ISO week.
WITH h AS (
  SELECT Store, Dept, Date, Weekly_Sales, IsHoliday FROM (
    SELECT Store, Dept, Date,
           CASE WHEN (lower(CAST(Weekly_Sales AS VARCHAR)) = 'nan') THEN NULL ELSE Weekly_Sales END AS Weekly_Sales,
           IsHoliday,
           row_number() OVER (PARTITION BY Store, Dept, Date ORDER BY loaded_at DESC) AS rn
    FROM weekly_sales) r
  WHERE rn = 1 AND Weekly_Sales IS NOT NULL)
SELECT Store, Dept, Date, CAST(weekofyear(Date) AS INTEGER) AS week,
       CAST(weekofyear(Date) IN (5, 6, 7) AS INTEGER) AS is_super_bowl_window,
       CAST(weekofyear(Date) IN (35, 36, 37) AS INTEGER) AS is_labor_day_window,
       CAST(weekofyear(Date) IN (46, 47, 48) AS INTEGER) AS is_thanksgiving_window,
       CAST(weekofyear(Date) IN (50, 51, 52) AS INTEGER) AS is_christmas_window,
       CAST(weekofyear(Date) IN (47, 48) AS INTEGER) AS is_black_friday_week
FROM h
