-- invoice_totals
WITH
-- include: typed_lines
SELECT InvoiceNo, count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS units,
  CAST(sum(CAST(Quantity AS DECIMAL(10,0)) * UnitPrice) AS DECIMAL(38,4)) AS value, max(CustomerID) AS CustomerID,
  min(InvoiceDate) AS first_time, max(InvoiceDate) AS last_time,
  upper(left(InvoiceNo, 1)) = 'C' AS is_return
FROM labelled WHERE InvoiceNo IS NOT NULL GROUP BY InvoiceNo
