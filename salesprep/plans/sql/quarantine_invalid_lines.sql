-- quarantine_invalid_lines
WITH
-- include: typed_lines
SELECT src_id, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
  CASE WHEN q_val IS NULL THEN 'Quantity' WHEN d_val IS NULL THEN 'InvoiceDate' ELSE 'UnitPrice' END AS reason
FROM valued WHERE q_val IS NULL OR d_val IS NULL OR p_val IS NULL
