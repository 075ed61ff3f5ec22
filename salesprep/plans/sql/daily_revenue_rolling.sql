-- daily_revenue_rolling
WITH
-- include: typed_lines
, d AS (
  SELECT CAST(InvoiceDate AS DATE) AS day, sum(CAST(Quantity AS DECIMAL(10,0)) * UnitPrice) AS rev FROM typed
  WHERE CAST(InvoiceDate AS DATE) >= DATE '2000-01-01' GROUP BY 1
), cal AS (
  SELECT CAST(unnest(generate_series((SELECT min(day) FROM d), (SELECT max(day) FROM d), INTERVAL 1 DAY)) AS DATE) AS day
), full_days AS (
  SELECT cal.day, CAST(coalesce(d.rev, 0) AS DECIMAL(38,4)) AS revenue FROM cal LEFT JOIN d USING (day)
)
SELECT day, revenue,
  CAST(sum(revenue) OVER w AS DECIMAL(38,4)) AS revenue_7d,
  CAST(sum(revenue) OVER w AS DOUBLE) / count(*) OVER w AS avg_7d
FROM full_days
WINDOW w AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
