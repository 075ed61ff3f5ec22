-- stream_late_line_report
WITH
-- include: typed_lines
, v AS (
  SELECT b.source, CAST(date_diff('second', d_val, v.landed_at) AS DOUBLE) / 3600.0 AS h
  FROM valued v LEFT JOIN landing_batches b ON v.batch_id = b.batch_id
  WHERE q_val IS NOT NULL AND d_val IS NOT NULL AND p_val IS NOT NULL
)
SELECT source,
  CASE WHEN h < 1 THEN '<1h' WHEN h < 24 THEN '1h-1d' WHEN h < 168 THEN '1d-7d' WHEN h < 720 THEN '7d-30d' ELSE '>30d' END AS bucket,
  count(*) AS lines, max(h) AS max_late_hours
FROM v GROUP BY 1, 2
