-- top_products_per_month
WITH
-- include: typed_lines
, u AS (
  SELECT CAST(year(InvoiceDate) AS INTEGER) AS InvoiceYear, CAST(month(InvoiceDate) AS INTEGER) AS InvoiceMonth,
    StockCode, CAST(sum(Quantity) AS BIGINT) AS units
  FROM based WHERE TransactionType = 'SALE' AND StockCode IS NOT NULL GROUP BY 1, 2, 3
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY InvoiceYear, InvoiceMonth ORDER BY units DESC, StockCode) AS INTEGER) AS rank FROM u
)
SELECT InvoiceYear, InvoiceMonth, rank, StockCode, units FROM r WHERE rank <= 10
