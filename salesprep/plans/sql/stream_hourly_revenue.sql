-- stream_hourly_revenue
WITH
-- include: typed_lines
, v AS (
  SELECT date_trunc('hour', d_val) AS window_start, landed_at, CAST(q_val AS DECIMAL(10,0)) * p_val AS amount
  FROM valued WHERE q_val IS NOT NULL AND d_val IS NOT NULL AND p_val IS NOT NULL
)
SELECT window_start, count(*) AS lines, CAST(sum(amount) AS DECIMAL(38,4)) AS revenue
FROM v WHERE landed_at <= window_start + INTERVAL 49 HOUR
GROUP BY window_start
