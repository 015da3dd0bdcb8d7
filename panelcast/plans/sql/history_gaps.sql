-- Runs of missing Fridays inside a series, listed week by week and then joined into runs.
WITH latest AS (
  SELECT Store, Dept, Date,
         CASE WHEN lower(CAST(Weekly_Sales AS VARCHAR)) = 'nan' THEN NULL ELSE Weekly_Sales END AS Weekly_Sales
  FROM weekly_sales
  QUALIFY row_number() OVER (PARTITION BY Store, Dept, Date ORDER BY loaded_at DESC) = 1),
h AS (SELECT * FROM latest WHERE Weekly_Sales IS NOT NULL),
spans AS (SELECT Store, Dept, min(Date) AS first, max(Date) AS last FROM h GROUP BY ALL),
weeks AS (SELECT Store, Dept, unnest(generate_series(first, last, INTERVAL 7 DAY))::DATE AS Date FROM spans),
missing AS (
  SELECT w.*, l.Date IS NOT NULL AS delivered,
         w.Date - 7 * row_number() OVER (PARTITION BY w.Store, w.Dept ORDER BY w.Date)::INT AS run
  FROM weeks w LEFT JOIN latest l USING (Store, Dept, Date)
  WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.Store = w.Store AND h.Dept = w.Dept AND h.Date = w.Date))
SELECT Store, Dept, min(Date) AS gap_start, max(Date) AS gap_end, count(*)::INT AS weeks,
       count(*) FILTER (WHERE delivered)::INT AS unusable_weeks
FROM missing GROUP BY Store, Dept, run
