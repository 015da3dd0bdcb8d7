-- Series kept and dropped, and rows kept, for minimum lengths 52 and 91.
WITH h AS (
  SELECT Store, Dept, Date, Weekly_Sales, IsHoliday FROM (
    SELECT Store, Dept, Date,
           CASE WHEN (lower(CAST(Weekly_Sales AS VARCHAR)) = 'nan') THEN NULL ELSE Weekly_Sales END AS Weekly_Sales,
           IsHoliday,
           row_number() OVER (PARTITION BY Store, Dept, Date ORDER BY loaded_at DESC) AS rn
    FROM weekly_sales) r
  WHERE rn = 1 AND Weekly_Sales IS NOT NULL),
l AS (SELECT Store, Dept, count(*) AS length FROM h GROUP BY Store, Dept)
SELECT CAST(m.min_len AS INTEGER) AS min_len, count(*) AS series_total,
       count(*) FILTER (WHERE length >= m.min_len) AS series_kept,
       count(*) FILTER (WHERE length < m.min_len) AS series_dropped,
       coalesce(sum(length) FILTER (WHERE length >= m.min_len), 0) AS rows_kept
FROM l, (VALUES (52), (91)) m(min_len) GROUP BY m.min_len
