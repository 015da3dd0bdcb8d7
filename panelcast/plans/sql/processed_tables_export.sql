-- Light feature tables of the history and of the requests, medians taken within each.
WITH h AS (
  SELECT Store, Dept, Date, Weekly_Sales, IsHoliday FROM (
    SELECT Store, Dept, Date,
           CASE WHEN (lower(CAST(Weekly_Sales AS VARCHAR)) = 'nan') THEN NULL ELSE Weekly_Sales END AS Weekly_Sales,
           IsHoliday,
           row_number() OVER (PARTITION BY Store, Dept, Date ORDER BY loaded_at DESC) AS rn
    FROM weekly_sales) r
  WHERE rn = 1 AND Weekly_Sales IS NOT NULL),
scov AS (
  SELECT DISTINCT Store, Date, IsHoliday,
         CASE WHEN (lower(CAST(Temperature AS VARCHAR)) = 'nan') THEN NULL ELSE Temperature END AS Temperature,
         CASE WHEN (lower(CAST(Fuel_Price AS VARCHAR)) = 'nan') THEN NULL ELSE Fuel_Price END AS Fuel_Price,
         CASE WHEN (lower(CAST(MarkDown1 AS VARCHAR)) = 'nan') THEN NULL ELSE MarkDown1 END AS MarkDown1,
         CASE WHEN (lower(CAST(MarkDown2 AS VARCHAR)) = 'nan') THEN NULL ELSE MarkDown2 END AS MarkDown2,
         CASE WHEN (lower(CAST(MarkDown3 AS VARCHAR)) = 'nan') THEN NULL ELSE MarkDown3 END AS MarkDown3,
         CASE WHEN (lower(CAST(MarkDown4 AS VARCHAR)) = 'nan') THEN NULL ELSE MarkDown4 END AS MarkDown4,
         CASE WHEN (lower(CAST(MarkDown5 AS VARCHAR)) = 'nan') THEN NULL ELSE MarkDown5 END AS MarkDown5,
         CASE WHEN (lower(CAST(CPI AS VARCHAR)) = 'nan') THEN NULL ELSE CPI END AS CPI,
         CASE WHEN (lower(CAST(Unemployment AS VARCHAR)) = 'nan') THEN NULL ELSE Unemployment END AS Unemployment
  FROM store_features),
req AS (SELECT Store, Dept, Date, CAST(NULL AS DOUBLE) AS Weekly_Sales, IsHoliday FROM forecast_requests),
se_lf_train AS (
  SELECT x.Store, x.Dept, x.Date, x.Weekly_Sales, x.IsHoliday, c.Temperature, c.Fuel_Price,
         c.MarkDown1, c.MarkDown2, c.MarkDown3, c.MarkDown4, c.MarkDown5, c.CPI, c.Unemployment, s.Type, s.Size
  FROM h x LEFT JOIN scov c ON c.Store = x.Store AND c.Date = x.Date AND c.IsHoliday = x.IsHoliday
            LEFT JOIN stores s ON s.Store = x.Store),
med_lf_train AS (SELECT median(CPI) AS c, median(Unemployment) AS u FROM se_lf_train),
lf_train AS (
  SELECT Store, Dept, Date, Weekly_Sales, IsHoliday, Temperature, Fuel_Price,
         coalesce(MarkDown1, 0.0) AS MarkDown1, coalesce(MarkDown2, 0.0) AS MarkDown2,
         coalesce(MarkDown3, 0.0) AS MarkDown3, coalesce(MarkDown4, 0.0) AS MarkDown4,
         coalesce(MarkDown5, 0.0) AS MarkDown5, coalesce(CPI, med_lf_train.c) AS CPI,
         coalesce(Unemployment, med_lf_train.u) AS Unemployment, Type, Size,
         CAST(weekofyear(Date) AS INTEGER) AS Week, CAST(month(Date) AS INTEGER) AS Month,
         CAST(year(Date) AS INTEGER) AS Year
  FROM se_lf_train CROSS JOIN med_lf_train),
se_lf_test AS (
  SELECT x.Store, x.Dept, x.Date, x.Weekly_Sales, x.IsHoliday, c.Temperature, c.Fuel_Price,
         c.MarkDown1, c.MarkDown2, c.MarkDown3, c.MarkDown4, c.MarkDown5, c.CPI, c.Unemployment, s.Type, s.Size
  FROM req x LEFT JOIN scov c ON c.Store = x.Store AND c.Date = x.Date AND c.IsHoliday = x.IsHoliday
            LEFT JOIN stores s ON s.Store = x.Store),
med_lf_test AS (SELECT median(CPI) AS c, median(Unemployment) AS u FROM se_lf_test),
lf_test AS (
  SELECT Store, Dept, Date, Weekly_Sales, IsHoliday, Temperature, Fuel_Price,
         coalesce(MarkDown1, 0.0) AS MarkDown1, coalesce(MarkDown2, 0.0) AS MarkDown2,
         coalesce(MarkDown3, 0.0) AS MarkDown3, coalesce(MarkDown4, 0.0) AS MarkDown4,
         coalesce(MarkDown5, 0.0) AS MarkDown5, coalesce(CPI, med_lf_test.c) AS CPI,
         coalesce(Unemployment, med_lf_test.u) AS Unemployment, Type, Size,
         CAST(weekofyear(Date) AS INTEGER) AS Week, CAST(month(Date) AS INTEGER) AS Month,
         CAST(year(Date) AS INTEGER) AS Year
  FROM se_lf_test CROSS JOIN med_lf_test)
SELECT 'train' AS split, * FROM lf_train
UNION ALL
SELECT 'test', * FROM lf_test
