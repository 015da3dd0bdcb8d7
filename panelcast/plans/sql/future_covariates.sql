-- Covariates of the next 39 weekly steps of series with at least 52 history rows.
WITH h AS (
  SELECT Store, Dept, Date, Weekly_Sales, IsHoliday FROM (
    SELECT Store, Dept, Date,
           CASE WHEN (lower(CAST(Weekly_Sales AS VARCHAR)) = 'nan') THEN NULL ELSE Weekly_Sales END AS Weekly_Sales,
           IsHoliday,
           row_number() OVER (PARTITION BY Store, Dept, Date ORDER BY loaded_at DESC) AS rn
    FROM weekly_sales) r
  WHERE rn = 1 AND Weekly_Sales IS NOT NULL),
l AS (SELECT Store, Dept, max(Date) AS last_date FROM h GROUP BY Store, Dept HAVING count(*) >= 52),
f AS (SELECT Store, Dept, last_date + INTERVAL 7 DAY + CAST((12 - isodow(last_date + INTERVAL 7 DAY)) % 7 AS INTEGER) * INTERVAL 1 DAY AS first FROM l),
g AS (SELECT Store, Dept, CAST(first + (s - 1) * 7 * INTERVAL 1 DAY AS DATE) AS Date FROM f, range(1, 40) t(s)),
c AS (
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
j AS (SELECT g.Store, g.Dept, g.Date, c.IsHoliday, c.Temperature, c.Fuel_Price, c.MarkDown1, c.MarkDown2, c.MarkDown3,
             c.MarkDown4, c.MarkDown5, c.CPI, c.Unemployment, s.Size
      FROM g LEFT JOIN c ON c.Store = g.Store AND c.Date = g.Date LEFT JOIN stores s ON s.Store = g.Store),
m AS (SELECT median(CPI) AS c, median(Unemployment) AS u FROM j)
SELECT Store, Dept, Date, IsHoliday, Temperature, Fuel_Price,
       coalesce(MarkDown1, 0.0) AS MarkDown1, coalesce(MarkDown2, 0.0) AS MarkDown2, coalesce(MarkDown3, 0.0) AS MarkDown3,
       coalesce(MarkDown4, 0.0) AS MarkDown4, coalesce(MarkDown5, 0.0) AS MarkDown5,
       coalesce(CPI, m.c) AS CPI, coalesce(Unemployment, m.u) AS Unemployment, Size
FROM j CROSS JOIN m
