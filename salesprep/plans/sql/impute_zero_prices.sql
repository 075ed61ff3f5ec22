-- impute_zero_prices
WITH
-- include: typed_lines
,
-- include: report_lines
SELECT b.src_id, b.UnitPrice AS OldUnitPrice,
  CASE WHEN b.TransactionType = 'SALE' AND b.Quantity > 0 AND md.med IS NOT NULL
       THEN CAST(round(md.med, 4) AS DECIMAL(18,4)) ELSE b.UnitPrice END AS UnitPrice,
  CAST(CASE WHEN b.TransactionType = 'SALE' AND b.Quantity > 0 AND md.med IS NOT NULL THEN 2 ELSE 1 END AS TINYINT) AS Flag_ZeroPrice
FROM based b LEFT JOIN medians md ON b.StockCode = md.StockCode
WHERE b.UnitPrice = 0
