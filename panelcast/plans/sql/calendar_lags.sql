-- Target of the same series exactly k weeks earlier, null when that week is absent.
WITH h AS (
  SELECT Store, Dept, Date, Weekly_Sales, IsHoliday FROM (
    SELECT Store, Dept, Date,
           CASE WHEN (lower(CAST(Weekly_Sales AS VARCHAR)) = 'nan') THEN NULL ELSE Weekly_Sales END AS Weekly_Sales,
           IsHoliday,
           row_number() OVER (PARTITION BY Store, Dept, Date ORDER BY loaded_at DESC) AS rn
    FROM weekly_sales) r
  WHERE rn = 1 AND Weekly_Sales IS NOT NULL)
SELECT h.Store, h.Dept, h.Date,
       l1.Weekly_Sales AS lag_1,
       l2.Weekly_Sales AS lag_2,
       l3.Weekly_Sales AS lag_3,
       l4.Weekly_Sales AS lag_4,
       l8.Weekly_Sales AS lag_8,
       l13.Weekly_Sales AS lag_13,
       l26.Weekly_Sales AS lag_26,
       l52.Weekly_Sales AS lag_52
FROM h
LEFT JOIN h l1 ON l1.Store = h.Store AND l1.Dept = h.Dept AND l1.Date = h.Date - INTERVAL 7 DAY
LEFT JOIN h l2 ON l2.Store = h.Store AND l2.Dept = h.Dept AND l2.Date = h.Date - INTERVAL 14 DAY
LEFT JOIN h l3 ON l3.Store = h.Store AND l3.Dept = h.Dept AND l3.Date = h.Date - INTERVAL 21 DAY
LEFT JOIN h l4 ON l4.Store = h.Store AND l4.Dept = h.Dept AND l4.Date = h.Date - INTERVAL 28 DAY
LEFT JOIN h l8 ON l8.Store = h.Store AND l8.Dept = h.Dept AND l8.Date = h.Date - INTERVAL 56 DAY
LEFT JOIN h l13 ON l13.Store = h.Store AND l13.Dept = h.Dept AND l13.Date = h.Date - INTERVAL 91 DAY
LEFT JOIN h l26 ON l26.Store = h.Store AND l26.Dept = h.Dept AND l26.Date = h.Date - INTERVAL 182 DAY
LEFT JOIN h l52 ON l52.Store = h.Store AND l52.Dept = h.Dept AND l52.Date = h.Date - INTERVAL 364 DAY
