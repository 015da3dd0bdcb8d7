-- Training and validation rows of the last 8-week fold; validation rows lose their target.
WITH h AS (
  SELECT Store, Dept, Date, Weekly_Sales, IsHoliday FROM (
    SELECT Store, Dept, Date,
           CASE WHEN (lower(CAST(Weekly_Sales AS VARCHAR)) = 'nan') THEN NULL ELSE Weekly_Sales END AS Weekly_Sales,
           IsHoliday,
           row_number() OVER (PARTITION BY Store, Dept, Date ORDER BY loaded_at DESC) AS rn
    FROM weekly_sales) r
  WHERE rn = 1 AND Weekly_Sales IS NOT NULL),
d AS (SELECT Date, row_number() OVER (ORDER BY Date) - 1 AS pos, count(*) OVER () AS n FROM (SELECT DISTINCT Date FROM h) x),
b AS (SELECT min(Date) AS ts,
             max(CASE WHEN pos = n - 9 THEN Date END) AS te,
             max(CASE WHEN pos = n - 8 THEN Date END) AS vs,
             max(Date) AS ve FROM d)
SELECT 'train' AS part, Store, Dept, Date, IsHoliday, Weekly_Sales FROM h, b WHERE Date BETWEEN b.ts AND b.te
UNION ALL
SELECT 'valid', Store, Dept, Date, IsHoliday, CAST(NULL AS DOUBLE) FROM h, b WHERE Date BETWEEN b.vs AND b.ve
