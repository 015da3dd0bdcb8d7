-- Integer calendar parts of each history date and the 0/1 holiday flag.
WITH h AS (
  SELECT Store, Dept, Date, Weekly_Sales, IsHoliday FROM (
    SELECT Store, Dept, Date,
           CASE WHEN (lower(CAST(Weekly_Sales AS VARCHAR)) = 'nan') THEN NULL ELSE Weekly_Sales END AS Weekly_Sales,
           IsHoliday,
           row_number() OVER (PARTITION BY Store, Dept, Date ORDER BY loaded_at DESC) AS rn
    FROM weekly_sales) r
  WHERE rn = 1 AND Weekly_Sales IS NOT NULL)
SELECT Store, Dept, Date,
       CAST(year(Date) AS INTEGER) AS year, CAST(month(Date) AS INTEGER) AS month,
       CAST(weekofyear(Date) AS INTEGER) AS week, CAST(day(Date) AS INTEGER) AS day,
       CAST(quarter(Date) AS INTEGER) AS quarter, CAST(dayofyear(Date) AS INTEGER) AS dayofyear,
       CAST(day(Date) = 1 AS INTEGER) AS is_month_start,
       CAST(Date = last_day(Date) AS INTEGER) AS is_month_end,
       CAST(month(Date) = 12 AND day(Date) = 31 AS INTEGER) AS is_year_end,
       CAST(IsHoliday AS INTEGER) AS IsHoliday
FROM h
