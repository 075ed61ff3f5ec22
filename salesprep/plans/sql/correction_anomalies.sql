-- correction_anomalies
WITH ups AS (
  SELECT DISTINCT update_id, src_id, op, changed_at FROM line_updates
),
lines AS (
  SELECT DISTINCT src_id, batch_id, landed_at FROM retail_lines
)
SELECT b.source, count(*) AS corrections,
  count(*) FILTER (WHERE l.landed_at IS NOT NULL AND u.changed_at < l.landed_at) AS before_landing,
  count(*) FILTER (WHERE l.landed_at IS NULL AND u.op = 'U') AS missing_line,
  count(*) FILTER (WHERE l.landed_at IS NOT NULL AND u.op = 'I') AS insert_existing
FROM ups u
LEFT JOIN lines l ON u.src_id = l.src_id
LEFT JOIN (SELECT DISTINCT batch_id, source FROM landing_batches) b ON l.batch_id = b.batch_id
GROUP BY b.source
