-- raw_quality_profile
WITH
-- include: typed_lines
SELECT
  count(*) AS TotalRows,
  count(*) FILTER (WHERE CustomerID IS NULL) AS NullCustomer,
  count(*) FILTER (WHERE Description IS NULL) AS NullDescription,
  count(*) FILTER (WHERE q_val < 1) AS NegativeQuantity,
  count(*) FILTER (WHERE q_val IS NULL) AS NullQuantity,
  count(*) FILTER (WHERE p_val IS NULL) AS NullPrice,
  count(*) FILTER (WHERE p_val = 0) AS ZeroUnitPrice,
  count(*) FILTER (WHERE Country IS NULL) AS NullCountry,
  count(*) FILTER (WHERE StockCode IS NULL) AS NullStockCode,
  count(*) FILTER (WHERE InvoiceNo IS NULL) AS NullInvoice,
  count(*) FILTER (WHERE d_val IS NULL) AS NullDate
FROM valued
