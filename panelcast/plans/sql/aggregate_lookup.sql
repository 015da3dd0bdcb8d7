-- Series, store, department and global means and medians of the history per request row.
WITH h AS (
  SELECT Store, Dept, Date, Weekly_Sales, IsHoliday FROM (
    SELECT Store, Dept, Date,
           CASE WHEN (lower(CAST(Weekly_Sales AS VARCHAR)) = 'nan') THEN NULL ELSE Weekly_Sales END AS Weekly_Sales,
           IsHoliday,
           row_number() OVER (PARTITION BY Store, Dept, Date ORDER BY loaded_at DESC) AS rn
    FROM weekly_sales) r
  WHERE rn = 1 AND Weekly_Sales IS NOT NULL),
sd AS (SELECT Store, Dept, avg(Weekly_Sales) AS mn, median(Weekly_Sales) AS md FROM h GROUP BY Store, Dept),
st AS (SELECT Store, avg(Weekly_Sales) AS mn, median(Weekly_Sales) AS md FROM h GROUP BY Store),
dp AS (SELECT Dept, avg(Weekly_Sales) AS mn, median(Weekly_Sales) AS md FROM h GROUP BY Dept),
gl AS (SELECT avg(Weekly_Sales) AS mn, median(Weekly_Sales) AS md FROM h)
SELECT r.Store, r.Dept, r.Date, sd.mn AS store_dept_mean, sd.md AS store_dept_median,
       st.mn AS store_mean, st.md AS store_median, dp.mn AS dept_mean, dp.md AS dept_median,
       gl.mn AS global_mean, gl.md AS global_median
FROM forecast_requests r
LEFT JOIN sd ON sd.Store = r.Store AND sd.Dept = r.Dept
LEFT JOIN st ON st.Store = r.Store
LEFT JOIN dp ON dp.Dept = r.Dept
CROSS JOIN gl
