-- Target of the k-th earlier row of the series.
WITH h AS (
  SELECT Store, Dept, Date, Weekly_Sales, IsHoliday FROM (
    SELECT Store, Dept, Date,
           CASE WHEN (lower(CAST(Weekly_Sales AS VARCHAR)) = 'nan') THEN NULL ELSE Weekly_Sales END AS Weekly_Sales,
           IsHoliday,
           row_number() OVER (PARTITION BY Store, Dept, Date ORDER BY loaded_at DESC) AS rn
    FROM weekly_sales) r
  WHERE rn = 1 AND Weekly_Sales IS NOT NULL)
SELECT Store, Dept, Date,
       lag(Weekly_Sales, 1) OVER w AS lag_1,
       lag(Weekly_Sales, 2) OVER w AS lag_2,
       lag(Weekly_Sales, 3) OVER w AS lag_3,
       lag(Weekly_Sales, 4) OVER w AS lag_4,
       lag(Weekly_Sales, 8) OVER w AS lag_8,
       lag(Weekly_Sales, 13) OVER w AS lag_13,
       lag(Weekly_Sales, 26) OVER w AS lag_26,
       lag(Weekly_Sales, 52) OVER w AS lag_52
FROM h WINDOW w AS (PARTITION BY Store, Dept ORDER BY Date)
