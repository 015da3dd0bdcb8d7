-- Missing (null or NaN) values per column of the covariate table as delivered.
SELECT 'Store' AS "column", count(*) FILTER (WHERE Store IS NULL) AS missing FROM store_features
UNION ALL
SELECT 'Date' AS "column", count(*) FILTER (WHERE Date IS NULL) AS missing FROM store_features
UNION ALL
SELECT 'Temperature' AS "column", count(*) FILTER (WHERE Temperature IS NULL OR (lower(CAST(Temperature AS VARCHAR)) = 'nan')) AS missing FROM store_features
UNION ALL
SELECT 'Fuel_Price' AS "column", count(*) FILTER (WHERE Fuel_Price IS NULL OR (lower(CAST(Fuel_Price AS VARCHAR)) = 'nan')) AS missing FROM store_features
UNION ALL
SELECT 'MarkDown1' AS "column", count(*) FILTER (WHERE MarkDown1 IS NULL OR (lower(CAST(MarkDown1 AS VARCHAR)) = 'nan')) AS missing FROM store_features
UNION ALL
SELECT 'MarkDown2' AS "column", count(*) FILTER (WHERE MarkDown2 IS NULL OR (lower(CAST(MarkDown2 AS VARCHAR)) = 'nan')) AS missing FROM store_features
UNION ALL
SELECT 'MarkDown3' AS "column", count(*) FILTER (WHERE MarkDown3 IS NULL OR (lower(CAST(MarkDown3 AS VARCHAR)) = 'nan')) AS missing FROM store_features
UNION ALL
SELECT 'MarkDown4' AS "column", count(*) FILTER (WHERE MarkDown4 IS NULL OR (lower(CAST(MarkDown4 AS VARCHAR)) = 'nan')) AS missing FROM store_features
UNION ALL
SELECT 'MarkDown5' AS "column", count(*) FILTER (WHERE MarkDown5 IS NULL OR (lower(CAST(MarkDown5 AS VARCHAR)) = 'nan')) AS missing FROM store_features
UNION ALL
SELECT 'CPI' AS "column", count(*) FILTER (WHERE CPI IS NULL OR (lower(CAST(CPI AS VARCHAR)) = 'nan')) AS missing FROM store_features
UNION ALL
SELECT 'Unemployment' AS "column", count(*) FILTER (WHERE Unemployment IS NULL OR (lower(CAST(Unemployment AS VARCHAR)) = 'nan')) AS missing FROM store_features
UNION ALL
SELECT 'IsHoliday' AS "column", count(*) FILTER (WHERE IsHoliday IS NULL) AS missing FROM store_features
