-- write_clustered_lines
WITH
-- include: typed_lines
SELECT src_id, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
  coalesce(CustomerID, 'UNKNOWN') AS CustomerID, Country,
  CAST(year(InvoiceDate) AS INTEGER) AS InvoiceYear, CAST(month(InvoiceDate) AS INTEGER) AS InvoiceMonth
FROM typed
