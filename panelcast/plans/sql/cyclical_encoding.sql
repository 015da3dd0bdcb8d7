-- Sine and cosine of the ISO week on a 52-week cycle and of the month on a 12-month cycle.
WITH h AS (
  SELECT Store, Dept, Date, Weekly_Sales, IsHoliday FROM (
    SELECT Store, Dept, Date,
           CASE WHEN (lower(CAST(Weekly_Sales AS VARCHAR)) = 'nan') THEN NULL ELSE Weekly_Sales END AS Weekly_Sales,
           IsHoliday,
           row_number() OVER (PARTITION BY Store, Dept, Date ORDER BY loaded_at DESC) AS rn
    FROM weekly_sales) r
  WHERE rn = 1 AND Weekly_Sales IS NOT NULL)
SELECT Store, Dept, Date, CAST(weekofyear(Date) AS INTEGER) AS week, CAST(month(Date) AS INTEGER) AS month,
       sin(2 * pi() * weekofyear(Date) / 52.0) AS week_sin, cos(2 * pi() * weekofyear(Date) / 52.0) AS week_cos,
       sin(2 * pi() * month(Date) / 12.0) AS month_sin, cos(2 * pi() * month(Date) / 12.0) AS month_cos
FROM h
