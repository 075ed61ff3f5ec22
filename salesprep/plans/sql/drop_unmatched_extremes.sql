-- drop_unmatched_extremes
WITH
-- include: typed_lines
SELECT src_id, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, 'extreme' AS Reason FROM valued e
WHERE e.q_val < -1000 AND NOT EXISTS (
  SELECT 1 FROM valued o
  WHERE o.CustomerID = e.CustomerID AND o.StockCode = e.StockCode AND o.p_val = e.p_val
    AND o.d_val = e.d_val AND o.q_val = abs(CAST(e.q_val AS BIGINT)))
