-- Row and column counts of each raw table as read.
SELECT 'weekly_sales' AS name, count(*) AS rows, CAST(6 AS INTEGER) AS columns, 'Store, Dept, Date, Weekly_Sales, IsHoliday, loaded_at' AS column_names FROM weekly_sales
UNION ALL SELECT 'forecast_requests', count(*), 4, 'Store, Dept, Date, IsHoliday' FROM forecast_requests
UNION ALL SELECT 'submission_template', count(*), 2, 'Id, Weekly_Sales' FROM submission_template
UNION ALL SELECT 'store_features', count(*), 12, 'Store, Date, Temperature, Fuel_Price, MarkDown1, MarkDown2, MarkDown3, MarkDown4, MarkDown5, CPI, Unemployment, IsHoliday' FROM store_features
UNION ALL SELECT 'stores', count(*), 3, 'Store, Type, Size' FROM stores
UNION ALL SELECT 'holiday_calendar', count(*), 4, 'holiday, ds, lower_window, upper_window' FROM holiday_calendar
