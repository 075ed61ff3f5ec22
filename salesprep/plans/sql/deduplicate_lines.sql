-- deduplicate_lines
WITH
-- include: typed_lines
, g AS (
  SELECT src_id, min(src_id) OVER (PARTITION BY InvoiceNo, StockCode, Quantity, UnitPrice, InvoiceDate, CustomerID) AS kept_src_id
  FROM labelled
)
SELECT src_id, kept_src_id, 'duplicate' AS Reason FROM g WHERE src_id <> kept_src_id
