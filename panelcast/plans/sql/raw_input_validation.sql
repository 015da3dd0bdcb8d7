-- Rows breaking each ingest rule of the raw tables.
WITH ws AS (SELECT * FROM weekly_sales),
latest AS (SELECT Store, Dept, Date, max(loaded_at) AS l FROM ws GROUP BY Store, Dept, Date),
ids AS (SELECT DISTINCT CAST(Store AS VARCHAR) || '_' || CAST(Dept AS VARCHAR) || '_' || strftime(Date, '%Y-%m-%d') AS Id FROM forecast_requests)
SELECT 'weekly_sales' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE Store IS NULL OR Dept IS NULL OR Date IS NULL) AS violations FROM ws
UNION ALL SELECT 'weekly_sales', 'not_friday', count(*) FILTER (WHERE isodow(Date) <> 5) FROM ws
UNION ALL SELECT 'weekly_sales', 'missing_target', count(*) FILTER (WHERE Weekly_Sales IS NULL OR lower(CAST(Weekly_Sales AS VARCHAR)) = 'nan') FROM ws
UNION ALL SELECT 'weekly_sales', 'repeated_row', coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM ws GROUP BY Store, Dept, Date, Weekly_Sales, IsHoliday, loaded_at) x
UNION ALL SELECT 'weekly_sales', 'restated_key', count(*) FROM ws JOIN latest USING (Store, Dept, Date) WHERE ws.loaded_at < latest.l
UNION ALL SELECT 'weekly_sales', 'unknown_store', count(*) FROM ws WHERE Store NOT IN (SELECT Store FROM stores WHERE Store IS NOT NULL)
UNION ALL SELECT 'forecast_requests', 'unknown_store', count(*) FROM forecast_requests WHERE Store NOT IN (SELECT Store FROM stores WHERE Store IS NOT NULL)
UNION ALL SELECT 'forecast_requests', 'duplicate_key', coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM forecast_requests GROUP BY Store, Dept, Date) x
UNION ALL SELECT 'forecast_requests', 'not_after_history', count(*) FROM forecast_requests WHERE Date <= (SELECT max(Date) FROM weekly_sales)
UNION ALL SELECT 'store_features', 'repeated_row', coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM store_features GROUP BY Store, Date, Temperature, Fuel_Price, MarkDown1, MarkDown2, MarkDown3, MarkDown4, MarkDown5, CPI, Unemployment, IsHoliday) x
UNION ALL SELECT 'store_features', 'unknown_store', count(*) FROM store_features WHERE Store NOT IN (SELECT Store FROM stores WHERE Store IS NOT NULL)
UNION ALL SELECT 'stores', 'unknown_type', count(*) FILTER (WHERE Type IS NULL OR Type NOT IN ('A', 'B', 'C')) FROM stores
UNION ALL SELECT 'submission_template', 'id_without_request', count(*) FROM submission_template WHERE Id NOT IN (SELECT Id FROM ids)
