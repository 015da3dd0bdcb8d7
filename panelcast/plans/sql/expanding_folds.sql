-- Three expanding folds of 8 dates over the distinct dates of the history.
WITH h AS (
  SELECT Store, Dept, Date, Weekly_Sales, IsHoliday FROM (
    SELECT Store, Dept, Date,
           CASE WHEN (lower(CAST(Weekly_Sales AS VARCHAR)) = 'nan') THEN NULL ELSE Weekly_Sales END AS Weekly_Sales,
           IsHoliday,
           row_number() OVER (PARTITION BY Store, Dept, Date ORDER BY loaded_at DESC) AS rn
    FROM weekly_sales) r
  WHERE rn = 1 AND Weekly_Sales IS NOT NULL),
d AS (SELECT Date, row_number() OVER (ORDER BY Date) - 1 AS pos, count(*) OVER () AS n
           FROM (SELECT DISTINCT Date FROM h) x),
folds AS (
  SELECT k.fold,
         min(d.Date) AS train_start,
         max(CASE WHEN d.pos = d.n - 8 * (4 - k.fold) - 1 THEN d.Date END) AS train_end,
         max(CASE WHEN d.pos = d.n - 8 * (4 - k.fold) THEN d.Date END) AS valid_start,
         max(CASE WHEN d.pos = d.n - 8 * (4 - k.fold) + 7 THEN d.Date END) AS valid_end
  FROM d, (VALUES (1), (2), (3)) k(fold)
  GROUP BY k.fold)
SELECT CAST(fold AS INTEGER) AS fold, train_start, train_end, valid_start, valid_end FROM folds
