-- invoices_without_customer
WITH
-- include: typed_lines
SELECT InvoiceNo, count(*) AS RowsPerInvoice
FROM lines GROUP BY InvoiceNo HAVING count(CustomerID) = 0
