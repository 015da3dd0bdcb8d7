-- Seasonal-naive backtest summary for validation lengths 4, 8 and 13 (three folds each).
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
settings AS (SELECT * FROM (VALUES (4), (8), (13)) s(v)),
folds AS (
  SELECT st.v, k.fold,
         max(CASE WHEN d.pos = d.n - st.v * (4 - k.fold) - 1 THEN d.Date END) AS train_end,
         max(CASE WHEN d.pos = d.n - st.v * (4 - k.fold) THEN d.Date END) AS valid_start,
         max(CASE WHEN d.pos = d.n - st.v * (4 - k.fold) + st.v - 1 THEN d.Date END) AS valid_end
  FROM d, settings st, (VALUES (1), (2), (3)) k(fold)
  WHERE d.n >= 4 * st.v
  GROUP BY st.v, k.fold),
train AS (SELECT f.v, f.fold, h.* FROM h JOIN folds f ON h.Date <= f.train_end),
valid AS (SELECT f.v, f.fold, h.* FROM h JOIN folds f ON h.Date BETWEEN f.valid_start AND f.valid_end),
m_sd AS (SELECT v, fold, Store, Dept, median(Weekly_Sales) AS m FROM train GROUP BY v, fold, Store, Dept),
m_d AS (SELECT v, fold, Dept, median(Weekly_Sales) AS m FROM train GROUP BY v, fold, Dept),
m_s AS (SELECT v, fold, Store, median(Weekly_Sales) AS m FROM train GROUP BY v, fold, Store),
m_g AS (SELECT v, fold, median(Weekly_Sales) AS m FROM train GROUP BY v, fold),
pred AS (
  SELECT x.v, x.fold, x.IsHoliday, x.Weekly_Sales AS y,
         greatest(coalesce(l.Weekly_Sales, sd.m, dd.m, ss.m, g.m), 0.0) AS p
  FROM valid x
  LEFT JOIN train l ON l.v = x.v AND l.fold = x.fold AND l.Store = x.Store AND l.Dept = x.Dept
                   AND l.Date = x.Date - INTERVAL 364 DAY
  LEFT JOIN m_sd sd ON sd.v = x.v AND sd.fold = x.fold AND sd.Store = x.Store AND sd.Dept = x.Dept
  LEFT JOIN m_d dd ON dd.v = x.v AND dd.fold = x.fold AND dd.Dept = x.Dept
  LEFT JOIN m_s ss ON ss.v = x.v AND ss.fold = x.fold AND ss.Store = x.Store
  LEFT JOIN m_g g ON g.v = x.v AND g.fold = x.fold),
per_fold AS (
  SELECT v, fold,
         sum(CASE WHEN IsHoliday THEN 5.0 ELSE 1.0 END * abs(y - p)) / sum(CASE WHEN IsHoliday THEN 5.0 ELSE 1.0 END) AS wmae,
         avg(abs(y - p)) AS mae
  FROM pred GROUP BY v, fold)
SELECT CAST(v AS INTEGER) AS validation_weeks, count(*) AS folds, avg(wmae) AS cv_wmae_mean,
       stddev_pop(wmae) AS cv_wmae_std, avg(mae) AS cv_mae_mean
FROM per_fold GROUP BY v
