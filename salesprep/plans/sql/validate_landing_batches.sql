-- validate_landing_batches
WITH per AS (
  SELECT batch_id, count(*) AS rows, count(DISTINCT src_id) AS lines, max(landed_at) AS landed_at
  FROM retail_lines GROUP BY batch_id
),
-- include: typed_lines
, v AS (
  SELECT batch_id,
    count(*) FILTER (WHERE q_val IS NOT NULL AND d_val IS NOT NULL AND p_val IS NOT NULL) AS valid_lines
  FROM valued GROUP BY batch_id
)
SELECT coalesce(b.batch_id, per.batch_id) AS batch_id, b.source, b.file_name,
  coalesce(b.landed_at, per.landed_at) AS landed_at,
  coalesce(per.rows, 0) AS rows, coalesce(per.lines, 0) AS lines,
  coalesce(per.rows, 0) - coalesce(per.lines, 0) AS copies,
  coalesce(v.valid_lines, 0) AS valid_lines,
  coalesce(per.lines, 0) - coalesce(v.valid_lines, 0) AS invalid_lines,
  b.batch_id IS NOT NULL AS in_manifest,
  CASE WHEN b.batch_id IS NULL THEN 'missing_from_manifest' WHEN coalesce(per.rows, 0) = 0 THEN 'empty' ELSE 'ok' END AS status
FROM per FULL OUTER JOIN landing_batches b ON per.batch_id = b.batch_id
LEFT JOIN v ON v.batch_id = per.batch_id
