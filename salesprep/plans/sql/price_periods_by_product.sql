-- price_periods_by_product
WITH
-- include: typed_lines
SELECT StockCode, UnitPrice, min(CAST(InvoiceDate AS DATE)) AS first_day, max(CAST(InvoiceDate AS DATE)) AS last_day,
  count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS units
FROM based WHERE TransactionType = 'SALE' AND StockCode IS NOT NULL AND UnitPrice > 0
GROUP BY StockCode, UnitPrice
