-- feed_mix_by_customer
WITH
-- include: typed_lines
, numbered AS (
  SELECT CASE WHEN regexp_full_match(t.CustomerID, '[0-9]+[.]0') THEN left(t.CustomerID, length(t.CustomerID) - 2) ELSE t.CustomerID END AS CustomerID,
    CAST(year(t.InvoiceDate) AS INTEGER) AS InvoiceYear, CAST(month(t.InvoiceDate) AS INTEGER) AS InvoiceMonth, b.source
  FROM typed t JOIN lines l ON t.src_id = l.src_id LEFT JOIN landing_batches b ON l.batch_id = b.batch_id
  WHERE t.CustomerID <> 'UNKNOWN'
), counted AS (
  SELECT CustomerID, InvoiceYear, InvoiceMonth, source, count(*) AS lines FROM numbered GROUP BY ALL
)
SELECT *, lines / sum(lines) OVER (PARTITION BY CustomerID, InvoiceYear, InvoiceMonth) AS share FROM counted
