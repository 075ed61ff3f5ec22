-- trace_line_outcomes
WITH
-- include: typed_lines
,
-- include: removed_lines
, left_raw AS (
  SELECT *, q_val IS NOT NULL AND d_val IS NOT NULL AND p_val IS NOT NULL AS valid
  FROM valued WHERE src_id NOT IN (SELECT src_id FROM extremes)
),
keys AS (
  SELECT DISTINCT trim(InvoiceNo, ' ') AS i, trim(StockCode, ' ') AS s FROM left_raw WHERE valid
)
SELECT src_id, batch_id, 'extreme' AS outcome, false AS quarantined FROM extremes
UNION ALL
SELECT l.src_id, l.batch_id,
  CASE WHEN NOT l.valid THEN 'invalid' WHEN l.src_id IN (SELECT src_id FROM repeats) THEN 'duplicate' ELSE 'clean' END,
  k.i IS NULL
FROM left_raw l LEFT JOIN keys k ON trim(l.InvoiceNo, ' ') = k.i AND trim(l.StockCode, ' ') = k.s
