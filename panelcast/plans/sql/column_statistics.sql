-- count, mean, sample deviation, min, exact quartiles and max of Store, Dept, Weekly_Sales.
WITH h AS (
  SELECT Store, Dept, Date, Weekly_Sales, IsHoliday FROM (
    SELECT Store, Dept, Date,
           CASE WHEN (lower(CAST(Weekly_Sales AS VARCHAR)) = 'nan') THEN NULL ELSE Weekly_Sales END AS Weekly_Sales,
           IsHoliday,
           row_number() OVER (PARTITION BY Store, Dept, Date ORDER BY loaded_at DESC) AS rn
    FROM weekly_sales) r
  WHERE rn = 1 AND Weekly_Sales IS NOT NULL)
SELECT 'Store' AS "column", count(Store) AS count, avg(Store::DOUBLE) AS mean, stddev_samp(Store::DOUBLE) AS std, min(Store)::DOUBLE AS min, quantile_cont(Store::DOUBLE, 0.25) AS q25, quantile_cont(Store::DOUBLE, 0.5) AS q50, quantile_cont(Store::DOUBLE, 0.75) AS q75, max(Store)::DOUBLE AS max FROM h
UNION ALL
SELECT 'Dept' AS "column", count(Dept) AS count, avg(Dept::DOUBLE) AS mean, stddev_samp(Dept::DOUBLE) AS std, min(Dept)::DOUBLE AS min, quantile_cont(Dept::DOUBLE, 0.25) AS q25, quantile_cont(Dept::DOUBLE, 0.5) AS q50, quantile_cont(Dept::DOUBLE, 0.75) AS q75, max(Dept)::DOUBLE AS max FROM h
UNION ALL
SELECT 'Weekly_Sales' AS "column", count(Weekly_Sales) AS count, avg(Weekly_Sales::DOUBLE) AS mean, stddev_samp(Weekly_Sales::DOUBLE) AS std, min(Weekly_Sales)::DOUBLE AS min, quantile_cont(Weekly_Sales::DOUBLE, 0.25) AS q25, quantile_cont(Weekly_Sales::DOUBLE, 0.5) AS q50, quantile_cont(Weekly_Sales::DOUBLE, 0.75) AS q75, max(Weekly_Sales)::DOUBLE AS max FROM h
