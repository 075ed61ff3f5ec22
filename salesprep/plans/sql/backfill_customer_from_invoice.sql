-- backfill_customer_from_invoice
WITH
-- include: typed_lines
SELECT t.src_id, t.InvoiceNo, t.CustomerID AS OldCustomerID,
  (SELECT max(d.CustomerID) FROM typed d WHERE d.InvoiceNo = t.InvoiceNo) AS NewCustomerID
FROM typed t
WHERE t.CustomerID IS NULL AND t.InvoiceNo IS NOT NULL
  AND EXISTS (SELECT 1 FROM typed d WHERE d.InvoiceNo = t.InvoiceNo AND d.CustomerID IS NOT NULL)
