-- extreme_quantity_rows
WITH
-- include: typed_lines
SELECT src_id, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country FROM valued
WHERE q_val = (SELECT min(q_val) FROM valued) OR q_val = (SELECT max(q_val) FROM valued)
