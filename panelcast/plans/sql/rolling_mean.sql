-- Mean of the previous n rows of the series, the row itself excluded.
WITH h AS (
  SELECT Store, Dept, Date, Weekly_Sales, IsHoliday FROM (
    SELECT Store, Dept, Date,
           CASE WHEN (lower(CAST(Weekly_Sales AS VARCHAR)) = 'nan') THEN NULL ELSE Weekly_Sales END AS Weekly_Sales,
           IsHoliday,
           row_number() OVER (PARTITION BY Store, Dept, Date ORDER BY loaded_at DESC) AS rn
    FROM weekly_sales) r
  WHERE rn = 1 AND Weekly_Sales IS NOT NULL)
SELECT Store, Dept, Date,
       avg(Weekly_Sales) OVER (PARTITION BY Store, Dept ORDER BY Date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS rolling_mean_4,
       avg(Weekly_Sales) OVER (PARTITION BY Store, Dept ORDER BY Date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS rolling_mean_8,
       avg(Weekly_Sales) OVER (PARTITION BY Store, Dept ORDER BY Date ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING) AS rolling_mean_13,
       avg(Weekly_Sales) OVER (PARTITION BY Store, Dept ORDER BY Date ROWS BETWEEN 26 PRECEDING AND 1 PRECEDING) AS rolling_mean_26
FROM h
