-- fill_unknown_customer
WITH
-- include: typed_lines
SELECT src_id,
  InvoiceNo AS OldInvoiceNo,
  InvoiceNo AS NewInvoiceNo,
  StockCode AS OldStockCode,
  StockCode AS NewStockCode,
  Description AS OldDescription,
  Description AS NewDescription,
  CAST(q_val AS BIGINT) AS OldQuantity,
  CAST(q_val AS BIGINT) AS NewQuantity,
  CAST(d_val AS DATE) AS OldInvoiceDate,
  CAST(d_val AS DATE) AS NewInvoiceDate,
  CAST(p_val AS DOUBLE) AS OldUnitPrice,
  CAST(p_val AS DOUBLE) AS NewUnitPrice,
  CustomerID AS OldCustomerID,
  'UNKNOWN' AS NewCustomerID,
  Country AS OldCountry,
  Country AS NewCountry,
  TIMESTAMP '2025-06-01 00:00:00' AS ChangeDate
FROM valued WHERE CustomerID IS NULL OR trim(CustomerID, ' ') = ''
