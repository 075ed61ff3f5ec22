-- ingest_raw_lines
WITH lines AS (
  SELECT DISTINCT * FROM retail_lines
)
SELECT l.src_id, l.InvoiceNo, l.StockCode, l.Description, l.Quantity, l.InvoiceDate, l.UnitPrice,
  l.CustomerID, l.Country, l.batch_id, l.landed_at, b.source, b.file_name
FROM lines l LEFT JOIN landing_batches b ON l.batch_id = b.batch_id
