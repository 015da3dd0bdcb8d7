-- Sample autocorrelation of every series at lags 1 to 52 with its own mean.
WITH h AS (
  SELECT Store, Dept, Date, Weekly_Sales, IsHoliday FROM (
    SELECT Store, Dept, Date,
           CASE WHEN (lower(CAST(Weekly_Sales AS VARCHAR)) = 'nan') THEN NULL ELSE Weekly_Sales END AS Weekly_Sales,
           IsHoliday,
           row_number() OVER (PARTITION BY Store, Dept, Date ORDER BY loaded_at DESC) AS rn
    FROM weekly_sales) r
  WHERE rn = 1 AND Weekly_Sales IS NOT NULL),
c AS (SELECT Store, Dept, Date, Weekly_Sales - avg(Weekly_Sales) OVER (PARTITION BY Store, Dept) AS d,
             row_number() OVER (PARTITION BY Store, Dept ORDER BY Date) AS t,
             count(*) OVER (PARTITION BY Store, Dept) AS n,
             max(Weekly_Sales) OVER (PARTITION BY Store, Dept) = min(Weekly_Sales) OVER (PARTITION BY Store, Dept) AS const
      FROM h),
den AS (SELECT Store, Dept, sum(d * d) AS s, max(n) AS n, bool_or(const) AS const FROM c GROUP BY Store, Dept),
num AS (SELECT a.Store, a.Dept, k.lag, sum(a.d * b.d) AS s
        FROM c a JOIN range(1, 53) k(lag) ON a.t > k.lag
        JOIN c b ON b.Store = a.Store AND b.Dept = a.Dept AND b.t = a.t - k.lag
        GROUP BY a.Store, a.Dept, k.lag)
SELECT num.Store, num.Dept, CAST(num.lag AS INTEGER) AS lag, CAST(den.n AS INTEGER) AS n,
       CASE WHEN den.const THEN NULL ELSE num.s / den.s END AS acf
FROM num JOIN den USING (Store, Dept)
WHERE num.lag <= den.n - 1
