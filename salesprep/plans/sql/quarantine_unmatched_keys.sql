-- quarantine_unmatched_keys
WITH
-- include: typed_lines
SELECT src_id, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country FROM lines l
WHERE NOT EXISTS (
  SELECT 1 FROM valued v
  WHERE v.q_val IS NOT NULL AND v.d_val IS NOT NULL AND v.p_val IS NOT NULL
    AND trim(v.InvoiceNo, ' ') = trim(l.InvoiceNo, ' ') AND trim(v.StockCode, ' ') = trim(l.StockCode, ' '))
