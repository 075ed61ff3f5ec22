-- quality_run_anomalies
WITH after AS (
  SELECT DISTINCT run_id, ReportDate, TotalRows, NullCustomer, ZeroPrice, NegativeQty
  FROM quality_runs WHERE Phase = 'AfterCleaning'
),
long AS (
  SELECT run_id, ReportDate, 'TotalRows' AS metric, CAST(TotalRows AS BIGINT) AS value FROM after
  UNION ALL SELECT run_id, ReportDate, 'NullCustomer', NullCustomer FROM after
  UNION ALL SELECT run_id, ReportDate, 'ZeroPrice', ZeroPrice FROM after
  UNION ALL SELECT run_id, ReportDate, 'NegativeQty', NegativeQty FROM after
),
stats AS (
  SELECT run_id, metric, value,
    count(value) OVER w AS n,
    avg(CAST(value AS DOUBLE)) OVER w AS mean,
    stddev_samp(CAST(value AS DOUBLE)) OVER w AS stddev
  FROM long
  WINDOW w AS (PARTITION BY metric ORDER BY ReportDate ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
SELECT run_id, metric, value, mean, stddev, (value - mean) / stddev AS z
FROM stats WHERE n >= 10 AND stddev > 0 AND abs((value - mean) / stddev) > 3
