-- History resolved from deliveries before 2021-06-01 merged with the later deliveries.
WITH v AS (
  SELECT Store, Dept, Date,
         CASE WHEN (lower(CAST(Weekly_Sales AS VARCHAR)) = 'nan') THEN NULL ELSE Weekly_Sales END AS Weekly_Sales,
         IsHoliday, loaded_at, loaded_at >= TIMESTAMP '2021-06-01 00:00:00' AS in_batch
  FROM weekly_sales),
old AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Store, Dept, Date ORDER BY loaded_at DESC) AS rn
                       FROM v WHERE NOT in_batch) x WHERE rn = 1 AND Weekly_Sales IS NOT NULL),
allv AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Store, Dept, Date ORDER BY loaded_at DESC) AS rn
                        FROM v) x WHERE rn = 1 AND Weekly_Sales IS NOT NULL),
batch_keys AS (SELECT DISTINCT Store, Dept, Date FROM v WHERE in_batch)
SELECT a.Store, a.Dept, a.Date, a.Weekly_Sales, a.IsHoliday,
       CASE WHEN b.Store IS NULL THEN 'kept' WHEN o.Store IS NOT NULL THEN 'updated' ELSE 'inserted' END AS action
FROM allv a
LEFT JOIN batch_keys b ON b.Store = a.Store AND b.Dept = a.Dept AND b.Date = a.Date
LEFT JOIN old o ON o.Store = a.Store AND o.Dept = a.Dept AND o.Date = a.Date
