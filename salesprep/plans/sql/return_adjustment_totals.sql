-- return_adjustment_totals
WITH
-- include: typed_lines
,
-- include: return_matches
SELECT CAST(sum(CASE WHEN TransactionType = 'RETURN' THEN 1 ELSE 0 END) AS BIGINT) AS ValidReturn,
  CAST(sum(CASE WHEN TransactionType = 'STOCK_ADJUSTMENT' THEN 1 ELSE 0 END) AS BIGINT) AS Adjustments
FROM judged
