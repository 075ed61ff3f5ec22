-- cleaning_deleted_log
WITH
-- include: typed_lines
,
-- include: removed_lines
SELECT src_id, InvoiceNo, StockCode, Description, q_val AS Quantity, d_val AS InvoiceDate, p_val AS UnitPrice, CustomerID, Country, 'extreme' AS Reason
FROM extremes
UNION ALL
SELECT r.src_id, r.InvoiceNo, r.StockCode, upper(trim(coalesce(r.Description, t.name), ' ')), r.Quantity, r.InvoiceDate, r.UnitPrice, r.CustomerID, r.Country, 'duplicate'
FROM repeats r LEFT JOIN top_names t ON r.StockCode = t.StockCode
