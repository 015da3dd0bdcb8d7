-- Mean and sample deviation of each series' last n history values, per request row.
WITH h AS (
  SELECT Store, Dept, Date, Weekly_Sales, IsHoliday FROM (
    SELECT Store, Dept, Date,
           CASE WHEN (lower(CAST(Weekly_Sales AS VARCHAR)) = 'nan') THEN NULL ELSE Weekly_Sales END AS Weekly_Sales,
           IsHoliday,
           row_number() OVER (PARTITION BY Store, Dept, Date ORDER BY loaded_at DESC) AS rn
    FROM weekly_sales) r
  WHERE rn = 1 AND Weekly_Sales IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY Store, Dept ORDER BY Date DESC) AS pos FROM h),
tails AS (
  SELECT Store, Dept,
         avg(CASE WHEN pos <= 4 THEN Weekly_Sales END) AS rolling_mean_4, stddev_samp(CASE WHEN pos <= 4 THEN Weekly_Sales END) AS rolling_std_4,
         avg(CASE WHEN pos <= 8 THEN Weekly_Sales END) AS rolling_mean_8, stddev_samp(CASE WHEN pos <= 8 THEN Weekly_Sales END) AS rolling_std_8,
         avg(CASE WHEN pos <= 13 THEN Weekly_Sales END) AS rolling_mean_13, stddev_samp(CASE WHEN pos <= 13 THEN Weekly_Sales END) AS rolling_std_13,
         avg(CASE WHEN pos <= 26 THEN Weekly_Sales END) AS rolling_mean_26, stddev_samp(CASE WHEN pos <= 26 THEN Weekly_Sales END) AS rolling_std_26
  FROM ranked GROUP BY Store, Dept)
SELECT r.Store, r.Dept, r.Date,
       t.rolling_mean_4, t.rolling_std_4,
       t.rolling_mean_8, t.rolling_std_8,
       t.rolling_mean_13, t.rolling_std_13,
       t.rolling_mean_26, t.rolling_std_26
FROM forecast_requests r LEFT JOIN tails t ON t.Store = r.Store AND t.Dept = r.Dept
