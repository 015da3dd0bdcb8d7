-- History rows with their store-week covariates and the store's type and size.
WITH h AS (
  SELECT Store, Dept, Date, Weekly_Sales, IsHoliday FROM (
    SELECT Store, Dept, Date,
           CASE WHEN (lower(CAST(Weekly_Sales AS VARCHAR)) = 'nan') THEN NULL ELSE Weekly_Sales END AS Weekly_Sales,
           IsHoliday,
           row_number() OVER (PARTITION BY Store, Dept, Date ORDER BY loaded_at DESC) AS rn
    FROM weekly_sales) r
  WHERE rn = 1 AND Weekly_Sales IS NOT NULL),
cov AS (
  SELECT DISTINCT Store, Date,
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
e AS (
  SELECT h.Store, h.Dept, h.Date, h.Weekly_Sales, h.IsHoliday, c.Temperature, c.Fuel_Price,
         c.MarkDown1, c.MarkDown2, c.MarkDown3, c.MarkDown4, c.MarkDown5, c.CPI, c.Unemployment,
         s.Type, s.Size
  FROM h LEFT JOIN cov c ON c.Store = h.Store AND c.Date = h.Date
         LEFT JOIN stores s ON s.Store = h.Store)
SELECT * FROM e
