-- repair_customers
WITH
-- include: typed_lines
, numbered AS (
  SELECT *, CASE WHEN regexp_full_match(CustomerID, '[0-9]+[.]0') THEN left(CustomerID, length(CustomerID) - 2) ELSE CustomerID END AS unified
  FROM typed
),
filled AS (
  SELECT n.*, (SELECT max(o.unified) FROM numbered o WHERE o.InvoiceNo = n.InvoiceNo) AS of_invoice FROM numbered n
)
SELECT src_id, InvoiceNo, CustomerID AS OldCustomerID, coalesce(unified, of_invoice, 'UNKNOWN') AS NewCustomerID,
  CASE WHEN unified IS NOT NULL THEN 'legacy' WHEN of_invoice IS NOT NULL THEN 'invoice' ELSE 'unknown' END AS step
FROM filled WHERE CustomerID IS NULL OR unified <> CustomerID
