-- stream_upsert_line_updates
WITH lines AS (
  SELECT DISTINCT * FROM retail_lines
),
ups AS (
  SELECT DISTINCT * FROM line_updates
),
win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY src_id ORDER BY changed_at DESC, update_id DESC) AS rn FROM ups
  ) WHERE rn = 1
)
SELECT coalesce(l.src_id, w.src_id) AS src_id,
  CASE WHEN w.op IN ('U', 'I') THEN w.InvoiceNo ELSE l.InvoiceNo END AS InvoiceNo,
  CASE WHEN w.op IN ('U', 'I') THEN w.StockCode ELSE l.StockCode END AS StockCode,
  CASE WHEN w.op IN ('U', 'I') THEN w.Description ELSE l.Description END AS Description,
  CASE WHEN w.op IN ('U', 'I') THEN w.Quantity ELSE l.Quantity END AS Quantity,
  CASE WHEN w.op IN ('U', 'I') THEN w.InvoiceDate ELSE l.InvoiceDate END AS InvoiceDate,
  CASE WHEN w.op IN ('U', 'I') THEN w.UnitPrice ELSE l.UnitPrice END AS UnitPrice,
  CASE WHEN w.op IN ('U', 'I') THEN w.CustomerID ELSE l.CustomerID END AS CustomerID,
  CASE WHEN w.op IN ('U', 'I') THEN w.Country ELSE l.Country END AS Country,
  l.batch_id, l.landed_at, w.update_id AS last_update_id
FROM lines l FULL OUTER JOIN win w ON l.src_id = w.src_id
WHERE w.op IS NULL OR w.op <> 'D'
