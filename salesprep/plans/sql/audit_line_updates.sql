-- audit_line_updates
WITH lines AS (
  SELECT DISTINCT * FROM retail_lines
),
ups AS (
  SELECT DISTINCT * FROM line_updates
),
seq AS (
  SELECT update_id, src_id, op, changed_at,
    lag(update_id) OVER w AS prev_id,
    CASE WHEN op = 'D' THEN NULL ELSE InvoiceNo END AS new_InvoiceNo,
    CASE WHEN op = 'D' THEN NULL ELSE StockCode END AS new_StockCode,
    CASE WHEN op = 'D' THEN NULL ELSE Description END AS new_Description,
    CASE WHEN op = 'D' THEN NULL ELSE Quantity END AS new_Quantity,
    CASE WHEN op = 'D' THEN NULL ELSE InvoiceDate END AS new_InvoiceDate,
    CASE WHEN op = 'D' THEN NULL ELSE UnitPrice END AS new_UnitPrice,
    CASE WHEN op = 'D' THEN NULL ELSE CustomerID END AS new_CustomerID,
    CASE WHEN op = 'D' THEN NULL ELSE Country END AS new_Country,
    lag(CASE WHEN op = 'D' THEN NULL ELSE InvoiceNo END) OVER w AS prev_InvoiceNo,
    lag(CASE WHEN op = 'D' THEN NULL ELSE StockCode END) OVER w AS prev_StockCode,
    lag(CASE WHEN op = 'D' THEN NULL ELSE Description END) OVER w AS prev_Description,
    lag(CASE WHEN op = 'D' THEN NULL ELSE Quantity END) OVER w AS prev_Quantity,
    lag(CASE WHEN op = 'D' THEN NULL ELSE InvoiceDate END) OVER w AS prev_InvoiceDate,
    lag(CASE WHEN op = 'D' THEN NULL ELSE UnitPrice END) OVER w AS prev_UnitPrice,
    lag(CASE WHEN op = 'D' THEN NULL ELSE CustomerID END) OVER w AS prev_CustomerID,
    lag(CASE WHEN op = 'D' THEN NULL ELSE Country END) OVER w AS prev_Country
  FROM ups
  WINDOW w AS (PARTITION BY src_id ORDER BY changed_at, update_id)
)
SELECT s.update_id, s.src_id, s.op, s.changed_at,
  CASE WHEN s.prev_id IS NULL THEN l.InvoiceNo ELSE s.prev_InvoiceNo END AS OldInvoiceNo,
  s.new_InvoiceNo AS NewInvoiceNo,
  CASE WHEN s.prev_id IS NULL THEN l.StockCode ELSE s.prev_StockCode END AS OldStockCode,
  s.new_StockCode AS NewStockCode,
  CASE WHEN s.prev_id IS NULL THEN l.Description ELSE s.prev_Description END AS OldDescription,
  s.new_Description AS NewDescription,
  CASE WHEN s.prev_id IS NULL THEN l.Quantity ELSE s.prev_Quantity END AS OldQuantity,
  s.new_Quantity AS NewQuantity,
  CASE WHEN s.prev_id IS NULL THEN l.InvoiceDate ELSE s.prev_InvoiceDate END AS OldInvoiceDate,
  s.new_InvoiceDate AS NewInvoiceDate,
  CASE WHEN s.prev_id IS NULL THEN l.UnitPrice ELSE s.prev_UnitPrice END AS OldUnitPrice,
  s.new_UnitPrice AS NewUnitPrice,
  CASE WHEN s.prev_id IS NULL THEN l.CustomerID ELSE s.prev_CustomerID END AS OldCustomerID,
  s.new_CustomerID AS NewCustomerID,
  CASE WHEN s.prev_id IS NULL THEN l.Country ELSE s.prev_Country END AS OldCountry,
  s.new_Country AS NewCountry
FROM seq s LEFT JOIN lines l ON s.src_id = l.src_id
