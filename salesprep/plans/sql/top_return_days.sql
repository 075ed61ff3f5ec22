-- top_return_days
WITH
-- include: typed_lines
,
-- include: return_matches
,
-- include: report_lines
, daily AS (
SELECT StockCode, Description, InvoiceDate_Date,
  CAST(sum(CASE WHEN TransactionType = 'SALE' THEN LineAmount ELSE 0 END) AS DECIMAL(38,4)) AS SaleRevenue,
  CAST(sum(CASE WHEN TransactionType = 'RETURN' THEN LineAmount ELSE 0 END) AS DECIMAL(38,4)) AS ReturnRevenue,
  CAST(sum(LineAmount) AS DECIMAL(38,4)) AS NetRevenue,
  CAST(sum(CASE WHEN TransactionType = 'SALE' THEN Quantity ELSE 0 END) AS BIGINT) AS SaleQuantity,
  CAST(sum(CASE WHEN TransactionType = 'RETURN' THEN Quantity ELSE 0 END) AS BIGINT) AS ReturnQuantity,
  CAST(sum(Quantity) AS BIGINT) AS NetQuantity
FROM report_days WHERE TransactionType IN ('SALE', 'RETURN')
GROUP BY StockCode, Description, InvoiceDate_Date
)
SELECT * FROM daily
ORDER BY ReturnRevenue ASC, StockCode ASC NULLS FIRST, Description ASC NULLS FIRST, InvoiceDate_Date ASC NULLS FIRST
LIMIT 20
