-- cap_adjustment_outliers
WITH
-- include: typed_lines
,
-- include: return_matches
,
-- include: report_lines
SELECT j.src_id, j.Quantity AS OldQuantity, CAST(sign(j.Quantity) * trunc(p99.t) AS INTEGER) AS NewQuantity
FROM judged j CROSS JOIN p99
WHERE j.TransactionType = 'STOCK_ADJUSTMENT' AND abs(CAST(j.Quantity AS BIGINT)) > p99.t
