-- invoice_consistency_check
WITH
-- include: typed_lines
SELECT trim(InvoiceNo, ' ') AS InvoiceNo, count(*) AS lines,
  count(DISTINCT nullif(trim(CustomerID, ' '), '')) AS customers,
  count(DISTINCT trim(Country, ' ')) AS countries,
  count(DISTINCT d_val) AS times
FROM valued WHERE InvoiceNo IS NOT NULL
GROUP BY trim(InvoiceNo, ' ')
HAVING count(DISTINCT nullif(trim(CustomerID, ' '), '')) > 1 OR count(DISTINCT trim(Country, ' ')) > 1
    OR count(DISTINCT d_val) > 1
