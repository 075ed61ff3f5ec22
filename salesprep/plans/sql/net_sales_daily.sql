-- net_sales_daily
WITH
-- include: typed_lines
,
-- include: return_matches
,
-- include: report_lines
SELECT StockCode, Description, InvoiceDate_Date,
  CAST(sum(LineAmount) AS DECIMAL(38,4)) AS NetRevenue, CAST(sum(Quantity) AS BIGINT) AS NetQuantity
FROM report_days WHERE TransactionType IN ('SALE', 'RETURN')
GROUP BY StockCode, Description, InvoiceDate_Date
