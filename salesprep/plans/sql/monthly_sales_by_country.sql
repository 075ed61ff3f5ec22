-- monthly_sales_by_country
WITH
-- include: typed_lines
SELECT Country, CAST(year(InvoiceDate) AS INTEGER) AS InvoiceYear, CAST(month(InvoiceDate) AS INTEGER) AS InvoiceMonth,
  CAST(sum(CASE WHEN TransactionType = 'SALE' THEN CAST(Quantity AS DECIMAL(10,0)) * UnitPrice ELSE 0 END) AS DECIMAL(38,4)) AS sale_value,
  CAST(sum(CASE WHEN TransactionType = 'RETURN' THEN CAST(Quantity AS DECIMAL(10,0)) * UnitPrice ELSE 0 END) AS DECIMAL(38,4)) AS return_value,
  count(DISTINCT InvoiceNo) AS invoices, count(DISTINCT CustomerID) AS customers
FROM based GROUP BY 1, 2, 3
