-- stock_adjustments_daily
WITH
-- include: typed_lines
,
-- include: return_matches
,
-- include: report_lines
SELECT StockCode, Description, InvoiceDate_Date,
  CAST(sum(LineAmount) AS DECIMAL(38,4)) AS AdjAmount, CAST(sum(Quantity) AS BIGINT) AS AdjQty
FROM report_days WHERE TransactionType = 'STOCK_ADJUSTMENT'
GROUP BY StockCode, Description, InvoiceDate_Date
