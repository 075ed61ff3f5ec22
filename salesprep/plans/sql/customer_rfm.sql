-- customer_rfm
WITH
-- include: typed_lines
, ref AS (SELECT max(CAST(InvoiceDate AS DATE)) + 1 AS d FROM typed)
SELECT CustomerID,
  CAST((SELECT d FROM ref) - max(CAST(InvoiceDate AS DATE)) FILTER (WHERE TransactionType = 'SALE') AS INTEGER) AS recency_days,
  count(DISTINCT InvoiceNo) FILTER (WHERE TransactionType = 'SALE') AS frequency,
  CAST(sum(CAST(Quantity AS DECIMAL(10,0)) * UnitPrice) AS DECIMAL(38,4)) AS monetary
FROM labelled WHERE CustomerID <> 'UNKNOWN'
GROUP BY CustomerID HAVING count(*) FILTER (WHERE TransactionType = 'SALE') > 0
