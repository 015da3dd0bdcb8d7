-- First and last date and distinct dates of each dated table.
SELECT 'weekly_sales' AS "table", min(Date) AS first_date, max(Date) AS last_date, count(DISTINCT Date) AS dates FROM weekly_sales
UNION ALL SELECT 'forecast_requests', min(Date), max(Date), count(DISTINCT Date) FROM forecast_requests
UNION ALL SELECT 'store_features', min(Date), max(Date), count(DISTINCT Date) FROM store_features
