-- content_redeliveries
WITH lines AS (
  SELECT DISTINCT * FROM retail_lines
),
firsts AS (
  SELECT *, min(landed_at) OVER (
      PARTITION BY InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
    ) AS first_landed
  FROM lines
),
later AS (
  SELECT batch_id, count(*) AS redelivered_lines,
    max(CAST(date_diff('second', first_landed, landed_at) AS DOUBLE) / 86400.0) AS max_days_after_first
  FROM firsts WHERE landed_at > first_landed GROUP BY batch_id
),
sizes AS (
  SELECT batch_id, count(*) AS lines FROM lines GROUP BY batch_id
)
SELECT l.batch_id, b.source, s.lines, l.redelivered_lines, l.max_days_after_first
FROM later l JOIN sizes s USING (batch_id) LEFT JOIN landing_batches b USING (batch_id)
