-- stream_batch_quality_metrics
WITH
-- include: typed_lines
SELECT batch_id, landed_at, count(*) AS lines,
  count(*) FILTER (WHERE NOT (q_val IS NOT NULL AND d_val IS NOT NULL AND p_val IS NOT NULL)) AS invalid_lines,
  count(*) FILTER (WHERE CustomerID IS NULL OR trim(CustomerID, ' ') = '') AS null_customer,
  count(*) FILTER (WHERE p_val = 0) AS zero_price,
  count(*) FILTER (WHERE q_val < 0) AS negative_qty
FROM valued GROUP BY batch_id, landed_at
