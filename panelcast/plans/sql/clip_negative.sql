-- Value of the same series 364 days before each request, raw and clipped at zero.
WITH h AS (
  SELECT Store, Dept, Date, Weekly_Sales, IsHoliday FROM (
    SELECT Store, Dept, Date,
           CASE WHEN (lower(CAST(Weekly_Sales AS VARCHAR)) = 'nan') THEN NULL ELSE Weekly_Sales END AS Weekly_Sales,
           IsHoliday,
           row_number() OVER (PARTITION BY Store, Dept, Date ORDER BY loaded_at DESC) AS rn
    FROM weekly_sales) r
  WHERE rn = 1 AND Weekly_Sales IS NOT NULL)
SELECT r.Store, r.Dept, r.Date, l.Weekly_Sales AS raw,
       CASE WHEN l.Weekly_Sales < 0 THEN 0.0 ELSE l.Weekly_Sales END AS clipped
FROM forecast_requests r
LEFT JOIN h l ON l.Store = r.Store AND l.Dept = r.Dept AND l.Date = r.Date - INTERVAL 364 DAY
